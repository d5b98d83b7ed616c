"""Credentials in texts, found through a trigram index.

For each rule a Boolean query over trigrams is derived from its regular
expression: what every match must contain. A batch of texts is indexed by
trigram, the posting lists are intersected and united as the query says, and
the expression runs only over the texts that remain. A rule without a mandatory
trigram, such as a run of hexadecimal digits, reads every text.

The index of a batch lives as long as the batch, as no text is searched twice:
storing trigram lists of a whole corpus would take more room than the corpus.

A null or empty text has no spans. A match that fails its rule's length is
dropped and not searched again. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from re import _constants as rc
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import spans as sp


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    least: int = 1  # characters of ``group`` that a match must have
    group: int = 0


# Formats of common credentials. ASCII letters only, hence (?a).
BASE_RULES = (
    Rule("assign", r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
)
BASE_KINDS = tuple(r.kind for r in BASE_RULES)
KINDS = tuple(r.kind for r in RULES)

# A query in conjunctive form: each set holds trigrams of which one must occur.
Query = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> Query:
    """The trigrams every match of ``pattern`` must contain, in lower case.

    Literal runs give their trigrams, alternatives unite the queries of their
    branches, and anything else may match any text and ends a run. An empty
    query means that no trigram is mandatory.
    """
    needed: set[frozenset[str]] = set()
    run = ""

    def end_run() -> None:
        nonlocal run
        needed.update(frozenset([run[i : i + 3]]) for i in range(len(run) - 2))
        run = ""

    def walk(parsed) -> None:
        nonlocal run
        for op, arg in parsed:
            if op is rc.LITERAL and arg < 128:
                run += chr(arg).lower()
                continue
            if op is rc.SUBPATTERN:
                walk(arg[3])
                continue
            end_run()
            if op is rc.BRANCH:
                branches = [_query_of(branch) for branch in arg[1]]
                if all(branches):
                    # One trigram set per branch would do; the longest branch query gives the pairing.
                    for i in range(max(map(len, branches))):
                        needed.add(frozenset().union(*(sorted(b, key=sorted)[i % len(b)] for b in branches)))
            elif op is rc.MAX_REPEAT and arg[0] >= 1:
                walk(arg[2])
                end_run()

    def _query_of(parsed) -> Query:
        nonlocal needed, run
        outer, needed, run = (needed, run), set(), ""
        walk(parsed)
        end_run()
        inner = frozenset(needed)
        needed, run = outer
        return inner

    return _query_of(regex_parser.parse(pattern))


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a << 16 | b << 8 | c


@cache
def _compiled(rules: tuple[Rule, ...]):
    """Per rule its query as trigram codes and its expression; and which codes any query names."""
    queries = [[np.array(sorted(map(_code, either))) for either in trigram_query(r.pattern)] for r in rules]
    wanted = np.zeros(1 << 24, dtype=bool)
    for query in queries:
        for codes in query:
            wanted[codes] = True
    # A greedy run of one class can be asked for at its least length at once.
    sources = [re.sub(r"^(\[[^]]+\])\+$", rf"\1{{{r.least},}}", r.pattern) for r in rules]
    return queries, [re.compile(s) for s in sources], wanted


def postings(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Rows of the batch that hold each wanted trigram, letters in lower case."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lists: dict[int, list[np.ndarray]] = {}
    step = 1 << 22
    for begin in range(int(offsets[0]), int(offsets[-1]), step):
        part = data[begin : min(begin + step + 2, int(offsets[-1]))]
        part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint32)
        codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        hits = np.flatnonzero(wanted[codes])
        at = hits + begin
        rows = np.searchsorted(offsets, at, "right") - 1
        within = at + 3 <= offsets[rows + 1]
        codes, rows = codes[hits][within], rows[within]
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], rows[order]
        cuts = np.flatnonzero(np.diff(codes)) + 1
        for code, own in zip(codes[np.r_[0, cuts]] if len(codes) else (), np.split(rows, cuts)):
            lists.setdefault(int(code), []).append(np.unique(own))
    return {code: np.unique(np.concatenate(own)) for code, own in lists.items()}


def candidates(query: list[np.ndarray], index: dict[int, np.ndarray], rows: int) -> np.ndarray:
    """Rows that satisfy a query; all rows if it is empty."""
    kept = None
    for codes in query:
        lists = [index[c] for c in codes.tolist() if c in index]
        either = np.unique(np.concatenate(lists)) if lists else np.zeros(0, dtype=np.int64)
        kept = either if kept is None else np.intersect1d(kept, either, assume_unique=True)
    return np.arange(rows) if kept is None else kept


def find_batch(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """Spans of every text of a batch, by start and then by the order of the rules."""
    texts = texts.fill_null("")
    queries, expressions, wanted = _compiled(rules)
    index = postings(texts, wanted) if len(texts) else {}
    plain = texts.to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in plain]
    for place, (rule, query, expression) in enumerate(zip(rules, queries, expressions)):
        for row in candidates(query, index, len(plain)).tolist():
            for m in expression.finditer(plain[row]):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[row].append((m.start(), place, m.end()))
    return [[(rules[place].kind, start, end) for start, place, end in sorted(own)] for own in found]


@F.arrow_udf(sp.SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    return sp.to_arrow(find_batch(texts))


def with_secrets(df: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """Add the credentials of each text as an array of (kind, start, end)."""
    return df.withColumn(into, _spans(F.col(text_col)))
