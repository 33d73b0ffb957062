"""Match rows against thousands of regular expressions without evaluating each on every row.

Most patterns require a literal substring; for example, `/ads?/banner` requires '/banner'. An
inverted index keys each such pattern by a rare byte n-gram of that literal. Each row's n-grams are
joined to the index, and a pattern is evaluated only on rows that contain its full literal.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    contains,
    explode,
    greatest,
    isnotnull,
    length,
    rlike,
    sequence,
    substring,
    translate,
    when,
)

from crawlframe.sources.config import UNIX_LINES_FLAG
from crawlframe.sources.folders import repartition_across_cores

# Up to this many patterns, evaluating them all is cheaper than joining to the index.
MAX_UNINDEXED = 32

_SHORT_GRAM, _LONG_GRAM = 3, 8

# Tokenizer for common Java regex syntax. A pattern with an `unknown` token yields no literals.
_TOKEN = re.compile(
    r"""(?P<text>(?:(?:[^\\\[(){|.^$*+?\ufffd]|\\[ -/:-@\[-`{-~])(?![*+?{]))+)
      | (?P<other>[^\\\[(){|*+?]|\\[ -/:-@\[-`{-~dDsSwWbBAzZtnrf]
          |\[\^?+(?:[^\[\]\\]|\\[^Qc])+\]|\(\?[dims-]*\))
      | (?P<repeat>[*+?]|\{[0-9]+(?:,[0-9]*)?\})
      | (?P<look>\(\?<?[=!])
      | (?P<group>\((?!\?)|\(\?(?:[dims-]*:|>|<[A-Za-z][A-Za-z0-9]*>))
      | (?P<end>\))
      | (?P<bar>\|)
      | (?P<unknown>.)""",
    re.VERBOSE | re.DOTALL,
)


def required_literals(pattern: str) -> list[set[bytes]]:
    """Return sets of ASCII-lowercased literals. Any matching text contains one from each set."""
    tokens = list(_TOKEN.finditer(pattern))
    return (
        []
        if any(t.lastgroup == "unknown" for t in tokens)
        else _parse_required_literals(iter(tokens))
    )


def _parse_required_literals(tokens: Iterator[re.Match]) -> list[set[bytes]]:
    """Consume tokens to the end of the current group and return its required literal sets."""
    branches, last_atom_start = [[]], 0
    for token in tokens:
        kind, branch = token.lastgroup, branches[-1]
        if kind == "end":
            break
        if kind == "repeat":
            del branch[last_atom_start:]
        last_atom_start = len(branch)
        if kind == "bar":
            branches.append([])
        elif kind == "text":
            literal = re.sub(r"\\(.)", r"\1", token[0]).encode().lower()
            branch += [{literal}] if len(literal) >= _SHORT_GRAM else []
        elif kind == "group":
            branch += _parse_required_literals(tokens)
        elif kind == "look":
            _parse_required_literals(tokens)
    if len(branches) == 1:
        return branches[0]
    if not all(branches):
        return []
    most_selective = (
        max(branch, key=lambda clause: min(map(len, clause))) for branch in branches
    )
    return [set().union(*most_selective)]


def _ngrams(literal: bytes) -> list[bytes]:
    size = _LONG_GRAM if len(literal) >= _LONG_GRAM else _SHORT_GRAM
    return [literal[i : i + size] for i in range(len(literal) - size + 1)]


class PatternIndex:
    """An n-gram index of valid, numbered patterns. Callers must evaluate those not in `numbers`."""

    def __init__(self, patterns: Mapping[int, str]) -> None:
        required = {
            number: required_literals(pattern) for number, pattern in patterns.items()
        }
        required = {number: clauses for number, clauses in required.items() if clauses}
        if len(required) <= MAX_UNINDEXED:
            required = {}
        literals = {
            lit for clauses in required.values() for clause in clauses for lit in clause
        }
        ngrams = {literal: _ngrams(literal) for literal in literals}
        ngram_freq = Counter(chain.from_iterable(ngrams.values()))
        # An n-gram that occurs in few literals is likely to be rare in the data too.
        rarest = {
            literal: min(grams, key=ngram_freq.get) for literal, grams in ngrams.items()
        }
        lit_freq = Counter(
            lit for clauses in required.values() for lit in set().union(*clauses)
        )

        def estimate_cost(clause: set[bytes]) -> float:
            return sum(
                (ngram_freq[rarest[lit]] + lit_freq[lit]) / len(rarest[lit])
                for lit in clause
            )

        self.numbers = required.keys()
        self._patterns = [UNIX_LINES_FLAG + patterns[number] for number in self.numbers]
        self._postings = [
            (rarest[literal], literal, number)
            for number, clauses in required.items()
            for literal in min(clauses, key=estimate_cost)
        ]

    def matches(self, df: DataFrame, column: str) -> DataFrame:
        """Return each row at least once, with the `pattern_no` of each indexed match in `column`.

        A pattern number can repeat for the same row. It is null on output rows that carry no match.
        """
        if not self.numbers:
            return df.withColumn("pattern_no", F.lit(None).cast("int"))
        ngrams, literals, numbers = zip(*self._postings)
        # Safe to broadcast: both tables come from config, whose rows and bytes are capped on load.
        postings, patterns = (
            broadcast(df.sparkSession.createDataFrame(pa.table(data)))
            for data in (
                {
                    "_gram": ngrams,
                    "_literal": literals,
                    "_number": pa.array(numbers, pa.int32()),
                },
                {
                    "_number": pa.array(list(self.numbers), pa.int32()),
                    "_pattern": self._patterns,
                },
            )
        )
        sizes = sorted(set(map(len, ngrams)))
        lowered = translate(
            column, string.ascii_uppercase, string.ascii_lowercase
        ).cast("binary")
        last_start = greatest(length("_bytes") - col("_size") + 1, F.lit(1))
        has_ngram = substring("_bytes", "_at", "_size") == col("_gram")
        is_first_ngram = (col("_size") == sizes[0]) & (col("_at") == 1)
        matched_number = when(rlike(column, "_pattern"), col("_number"))
        return (
            repartition_across_cores(df)
            .withColumn("_bytes", lowered)
            .withColumn("_size", explode(F.lit(sizes)))
            .withColumn("_at", explode(sequence(F.lit(1), last_start)))
            .join(postings, has_ngram & contains("_bytes", "_literal"), "left")
            .filter(is_first_ngram | isnotnull("_number"))
            .join(patterns, "_number", "left")
            .select(*df.columns, matched_number.alias("pattern_no"))
        )
