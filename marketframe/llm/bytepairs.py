"""Byte-level BPE encoding and decoding, as Spark expressions over a table of ranks."""

from __future__ import annotations

import base64
import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm.tables import stored

_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Splits a text into the pieces that are encoded by themselves; white space is Unicode's.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

#: Words whose ids are worked out once for all documents (about 40 MB); the others are encoded where they stand.
FREQUENT = 400_000
#: Share of the documents that the frequent words are counted in. It decides how fast texts are encoded, not how.
SAMPLE = 0.1
#: Short maps that a literal map is dealt over.
BUCKETS = 1 << 16
#: Stands for the rank of a pair that is no token.
NO_RANK = 2**31 - 1


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """A rank file (a token in base64 and its rank on each line) as (token, rank, packed).

    ``packed`` is the rank as four bytes, the lowest first. Ranks must run from 0
    without gaps, and each single byte must be a token.
    """
    with open(path, "rb") as file:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, file)))
    if [rank for rank, _ in pairs] != list(range(len(pairs))) or len({token for _, token in pairs if len(token) == 1}) < 256:
        raise ValueError(f"{path}: ranks have gaps, or a byte has no token")
    columns = {"token": [token for _, token in pairs], "rank": pa.array(range(len(pairs)), pa.int32()), "packed": [struct.pack("<I", rank) for rank, _ in pairs]}
    return spark.createDataFrame(pa.table(columns))


def literal_map(pairs: DataFrame) -> Column:
    """The rows (key, value) of a small table as one constant, to be asked by ``look_up``."""
    filed = pairs.groupBy(_bucket(F.col("key")).alias("id")).agg(F.collect_list(F.struct("key", "value")).alias("entries"))
    every = pairs.sparkSession.range(BUCKETS).join(filed, "id", "left")
    table = every.agg(F.sort_array(F.collect_list(F.struct("id", "entries"))).alias("t"))
    return table.select(F.transform("t", lambda x: F.map_from_entries(x["entries"]))).scalar()


def _bucket(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def look_up(table: Column, key: Column) -> Column:
    """The value of ``key`` in a ``literal_map``; null if it has none."""
    return F.get(table, _bucket(key))[key]


def _named(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def merge_bytes(word: Column, ranks: Column) -> Column:
    """The ids of a word (binary), by merging its bytes.

    Of all neighbours whose bytes together are a token, those of the lowest rank
    are merged, the first ones on a tie, until none are left. The fold goes over
    the places between parts, each as one number: the rank of the token that
    merging there would give, and below it the place. Its time grows with the
    square of the word's length.
    """
    def gap(first: Column, place: Column, end: Column) -> Column:
        rank = F.coalesce(look_up(ranks, F.substring(word, first + 1, end - first)), F.lit(NO_RANK))
        return F.shiftleft(rank.cast("long"), 32) + place

    def place(gaps: Column, i: Column) -> Column:
        return F.get(gaps, i).bitwiseAND(F.lit((1 << 32) - 1)).cast("int")

    def merge(gaps: Column, _: Column) -> Column:
        def at(i: Column) -> Column:
            before = gap(place(gaps, i - 2), place(gaps, i - 1), place(gaps, i + 1))
            after = gap(place(gaps, i - 1), place(gaps, i + 1), place(gaps, i + 2))
            return F.transform(F.array_remove(gaps, F.get(gaps, i)), lambda x, k: F.when(k == i - 1, before).when(k == i, after).otherwise(x))

        lowest = F.array_min(gaps)
        return F.when(lowest >= NO_RANK << 32, gaps).otherwise(_named((F.array_position(gaps, lowest) - 1).cast("int"), at))

    size = F.length(word)
    single = F.transform(F.sequence(F.lit(0), size), lambda i: F.when((i > 0) & (i < size), gap(i - 1, i, i + 1)).otherwise(F.lit(NO_RANK << 32) + i))
    ends = F.aggregate(F.sequence(F.lit(2), size), single, merge)
    parts = _named(ends, lambda g: F.transform(F.sequence(F.lit(1), F.size(g) - 1), lambda i: look_up(ranks, F.substring(word, place(g, i - 1) + 1, place(g, i) - place(g, i - 1)))))
    whole = look_up(ranks, word)
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(parts)


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def frequent_words(documents: DataFrame, most: int) -> DataFrame:
    """The words that occur most often in a sample, ``most`` of them or fewer, as ``word``."""
    sample = documents.filter(F.pmod(F.xxhash64("text"), F.lit(1000)) < 1000 * SAMPLE)
    counts = stored(sample.select(F.explode(split_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n")))
    levels = counts.groupBy("n").agg(F.count("*").alias("words"))
    level = levels.select("n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("words")).filter(F.col("words") <= most)
    return counts.join(F.broadcast(level.agg(F.min("n").alias("least"))), F.col("n") >= F.col("least")).select("word")


def _with_constant(df: DataFrame, name: str, constant: Column, use) -> DataFrame:
    """``df`` with the column ``name`` as ``use(constant)``; lambdas cannot hold the constant's query themselves."""
    return df.withColumn("_constant", constant).withColumn(name, _named(F.col("_constant"), use)).drop("_constant")


def _bytes_by_rank(ranks: DataFrame, column: str) -> Column:
    """The values of ``column`` in the order of their ranks, as one constant."""
    return ranks.agg(F.sort_array(F.collect_list(F.struct("rank", column))).alias("t")).select(F.col(f"t.{column}")).scalar()


def _joined(ids: Column, pieces: Column) -> Column:
    """The binary pieces of ``ids``, one after the other."""
    return F.array_join(F.transform(ids, lambda i: F.get(pieces, i)).cast("array<string>"), "").cast("binary")


def _encoded(documents: DataFrame, ranks: DataFrame, most: int, name: str, use) -> DataFrame:
    """``documents`` with the column ``name`` as ``use(ids, tables)``."""
    table = literal_map(ranks.select(F.col("token").alias("key"), F.col("rank").alias("value")))
    words = stored(frequent_words(documents, most))
    known = _with_constant(words, "value", table, lambda t: _named(F.col("word").cast("binary"), lambda w: merge_bytes(w, t)))
    known = literal_map(stored(known.select(F.col("word").alias("key"), "value")))

    def ids(tables: Column) -> Column:
        def of(word: Column) -> Column:
            return F.coalesce(look_up(tables["known"], word), _named(word.cast("binary"), lambda w: merge_bytes(w, tables["ranks"])))

        return F.flatten(F.transform(split_words(F.col("text")), of))

    tables = F.struct(known.alias("known"), table.alias("ranks"), *[_bytes_by_rank(ranks, c).alias(c) for c in ("token", "packed")])
    return _with_constant(documents, name, tables, lambda t: _named(ids(t), lambda x: use(x, t)))


def encode(documents: DataFrame, ranks: DataFrame, most: int = FREQUENT) -> DataFrame:
    """``documents`` with ``ids``, the token ids of the whole text.

    Each match of ``PATTERN`` is encoded by itself; there are no special tokens.
    The ids of the ``most`` frequent words are worked out once and looked up;
    all others are merged where they stand, by the same expression, so texts are
    never shuffled. A null or empty text has no ids. Repeated rows get equal ids;
    columns named ``ids`` and ``_constant`` are replaced.
    """
    return _encoded(documents, ranks, most, "ids", lambda ids, _: ids)


def decode(encoded: DataFrame, ranks: DataFrame) -> DataFrame:
    """``encoded`` with ``bytes``, what its ``ids`` stand for; empty without ids."""
    return _with_constant(encoded, "bytes", _bytes_by_rank(ranks, "token"), lambda t: _joined(F.col("ids"), t))


def token_digests(documents: DataFrame, ranks: DataFrame, most: int = FREQUENT) -> DataFrame:
    """How each text is encoded, in short, to compare tokenizers and to prove that nothing is lost.

    Gives doc_id, n_tokens, ids_sha256 (of the ids as unsigned 32-bit integers, the
    lowest byte first) and decoded_sha256 (of the bytes that the ids decode to).
    """
    def digests(ids: Column, t: Column) -> Column:
        return F.struct(
            F.size(ids).cast("long").alias("n_tokens"), F.sha2(_joined(ids, t["packed"]), 256).alias("ids_sha256"),
            F.sha2(_joined(ids, t["token"]), 256).alias("decoded_sha256"),
        )

    return _encoded(documents.select("doc_id", "text"), ranks, most, "found", digests).select("doc_id", "found.*")
