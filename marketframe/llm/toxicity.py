"""Toxic language, found by a weighted finite-state grammar over clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.samples import sample_by_label

# Words of the grammar that carry no insult themselves, in English, German, French and Spanish.
THREATS = {"kill", "murder", "strangle", "töten", "umbringen", "tuer", "matar"}
TARGETS = {"you", "your", "he", "she", "they", "them", "him", "her", "du", "dich", "ihr", "euch", "tu", "toi", "vous", "tú", "te", "usted", "ellos"}
NEGATIONS = {"not", "never", "no", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}

#: What an insult weighs by its place in the clause, and what a threat weighs.
PLACES = {"insult": 1.0, "aimed": 1.2, "negated": 0.7, "reported": 0.7}
THREAT = 5.0
#: Weight beyond which a text does not get more toxic.
MOST = 20.0
#: Words that a negation, a target or a threat reaches to either side.
REACH = 3

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_END = re.compile(r"[.!?;:\n]")


class Grammar(NamedTuple):
    """Insults with their weights, and the line from a text's weight to its log-odds.

    An insult is a whole word, or with ``*`` at its end the beginning of words.
    """

    insults: dict[str, float]
    slope: float
    offset: float


#: Letters of the word beginnings that are told apart.
STEMS = range(8, 3, -1)


def lexicon_scanner(grammar: Grammar) -> ahocorasick.Automaton:
    """The lexical transducer: finds insults and threats in one pass over the text."""
    scanner = ahocorasick.Automaton()
    for term in {t.rstrip("*") for t in grammar.insults} | THREATS:
        scanner.add_word(term, len(term))
    scanner.make_automaton()
    return scanner


def clauses_with_hits(text: str, scanner: ahocorasick.Automaton) -> Iterator[str]:
    """Clauses in which a term of the scanner begins a word, each once."""
    done = 0
    for end, length in scanner.iter(text):
        start = end - length + 1
        if start < done or (start and text[start - 1].isalnum()):
            continue
        begin = done
        for mark in _END.finditer(text, done, start):
            begin = mark.end()
        stop = _END.search(text, end)
        done = stop.end() if stop else len(text)
        yield text[begin:done]


def insult_in(word: str, insults: dict[str, float]) -> str | None:
    """The term that a word matches: itself, or else its longest known beginning."""
    if word in insults:
        return word
    return next((t for n in STEMS if len(word) > n and (t := word[:n] + "*") in insults), None)


def match_clause(clause: str, grammar: Grammar) -> Iterator[tuple[str, float]]:
    """Matches in a lower-case clause, as (term, weight).

    The clause's words pass the transducers in order: a reporting verb puts all
    that follows into reported speech; a negation weakens the insults within
    ``REACH`` words after it; a target before an insult or after it aims it; a
    threat counts only with a target after it.
    """
    reported, negated, target, threat, plain = False, -99, -99, -99, (-99, "")
    for i, word in enumerate(_WORD.findall(clause)):
        if term := insult_in(word, grammar.insults):
            place = "reported" if reported else "negated" if i - negated <= REACH else "aimed" if i - target <= REACH else "insult"
            yield term, PLACES[place] * grammar.insults[term]
            plain = (i, term) if place == "insult" else plain
        elif word in THREATS:
            threat = -99 if reported or i - negated <= REACH else i
        elif word in REPORTS:
            reported = True
        elif word in NEGATIONS:
            negated = i
        elif word in TARGETS:
            target = i
            if i - threat <= REACH:
                yield "threat", THREAT
            if i - plain[0] <= REACH:
                yield plain[1], PLACES["aimed"] * grammar.insults[plain[1]]


def text_weight(text: str, grammar: Grammar, scanner: ahocorasick.Automaton) -> float:
    """Sum over the terms matched anywhere in a text, each at its heaviest place."""
    heaviest: dict[str, float] = {}
    for clause in clauses_with_hits(text.lower(), scanner):
        for term, weight in match_clause(clause, grammar):
            heaviest[term] = max(weight, heaviest.get(term, 0.0))
    return sum(heaviest.values())


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w for w in words if len(w) > 2} | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _without_copies(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """One text of those whose smallest run of five words is the same."""
    found = {}
    for text, label in rows:
        words = text.lower().split()
        found.setdefault((min(zip(*(words[i:] for i in range(5)), strict=False), default=tuple(words)), label), (text, label))
    return list(found.values())


def learn_insults(rows: list[tuple[str, int]], least: float = 35.0) -> dict[str, float]:
    """Terms that set toxic texts apart, with their log-likelihood ratios.

    A term must be ten times as common in toxic texts, by a G-test of at least
    ``least``: chance alone gives none among a million terms.
    """
    toxic, clean = Counter(), Counter()
    for text, label in rows:
        (toxic if label else clean).update(_terms(text))
    n = max(1, sum(1 for _, label in rows if label))
    m = max(1, len(rows) - n)
    found = {}
    for term, a in toxic.items():
        b = clean[term]
        ratio = math.log((a + 0.5) / (n + 1)) - math.log((b + 0.5) / (m + 1))
        expected = (a + b) * n / (n + m)
        if ratio > math.log(10) and 2 * (a * math.log(a / expected) + (b and b * math.log(b / (a + b - expected)))) >= least:
            found[term] = ratio
    return found


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on one value, by Newton steps with a little ridge."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - y) + 0.05 * beta
        beta -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def learn_grammar(rows: Iterable[tuple[str, int]]) -> Grammar:
    """Insults and the scale of the score, from (text, label) pairs."""
    rows = _without_copies(list(rows))
    if len({label for _, label in rows}) < 2:
        return Grammar({}, 1.0, -3.0)
    grammar = Grammar(learn_insults(rows), 1.0, 0.0)
    scanner = lexicon_scanner(grammar)
    weights = np.array([text_weight(text, grammar, scanner) for text, _ in rows])
    return grammar._replace(**dict(zip(("slope", "offset"), _fit_line(np.minimum(weights, MOST), np.array([y for _, y in rows], dtype=float)), strict=True)))


def toxic_chance(text: str, grammar: Grammar, scanner: ahocorasick.Automaton) -> float:
    weight = min(text_weight(text, grammar, scanner), MOST)
    return 1 / (1 + math.exp(-grammar.slope * weight - grammar.offset))


def fit_toxicity(labelled: DataFrame, labels: DataFrame | None = None, most: int = 2500, longest: int = 20_000) -> Grammar:
    """Learn from at most about ``most`` texts of each label, none above ``longest`` characters.

    ``labelled`` has doc_id, text and label (1: toxic); the label may be in a table
    of its own, ``labels`` (doc_id, label).
    """
    rows = sample_by_label(labelled, most, longest, labels).select("doc_id", "text", "label").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return learn_grammar(zip(rows["text"], rows["label"], strict=True))


def score_toxicity(documents: DataFrame, grammar: Grammar, name: str = "score") -> DataFrame:
    """``documents`` with the column ``name``, the chance from 0 to 1 that a text is toxic.

    Adds up the clauses matched anywhere in the text; a text without a match,
    empty or null gets the chance of such texts. Repeated rows get equal scores;
    a column of that name is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scanner = lexicon_scanner(grammar)
        return pd.Series([toxic_chance(text or "", grammar, scanner) for text in texts], dtype=float)

    return documents.withColumn(name, score("text"))
