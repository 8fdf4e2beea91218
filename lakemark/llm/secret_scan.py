"""Finds secrets in texts: known patterns, and strings of high entropy.

Patterns find assigned secrets, access keys and long hexadecimal numbers.
Beside them, a window slides over every long unbroken string; for each
character class the Shannon entropy of the window is kept up to date from the
counts of its characters, one added and one removed at each step.  Windows
above their class's threshold are joined to one span of kind ``entropy``
where they meet, whatever their classes.
Strings on the allow list (natural words, numbers, addresses, UUIDs) are left
out there; they never hide a pattern's match.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemark.llm.storage import text_or_empty

# Kind, pattern, the group whose length counts, and the least length.
PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["entropy"]

WINDOW = 24
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Character classes with the least entropy, in bits a character, of a random-looking window.
# Keys in a single letter case seldom reach the bits of all characters; words without digits are no such keys.
# A run is only looked at from its start, so that long runs of letters take linear time.
CLASSES = [(re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0), (CANDIDATE, 4.0)] + [
    (re.compile(rf"(?<![{case}0-9])(?=[{case}]*[0-9])(?=[0-9]*[{case}])[{case}0-9]{{{WINDOW},}}"), 3.5)
    for case in ("a-z", "A-Z")]
# Strings that look random to a short window but are none: words with joining marks, numbers, UUIDs, paths of words.
ALLOWED = re.compile(r"[A-Z]?[a-z]+(?:[-_/+=][A-Z]?[a-z]+)*[-_/+=]*|[A-Z]+(?:[-_/+=][A-Z]+)*|[0-9_/+=-]+|(.)\1+"
                     r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# One more than a window holds, as a character is added before one is removed.
TERMS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def random_spans(text: str, start: int, end: int, least: float) -> list[tuple[int, int]]:
    """Parts of ``text[start:end]`` covered by windows with at least ``least`` bits a character."""
    counts: defaultdict[str, int] = defaultdict(int)
    total, spans = 0.0, []
    enough = WINDOW * (math.log2(WINDOW) - least)
    for at in range(start, end):
        added = text[at]
        counts[added] += 1
        total += TERMS[counts[added]] - TERMS[counts[added] - 1]
        if at - start >= WINDOW:
            removed = text[at - WINDOW]
            counts[removed] -= 1
            total -= TERMS[counts[removed] + 1] - TERMS[counts[removed]]
        if at - start >= WINDOW - 1 and total <= enough + 1e-9:
            first = at - WINDOW + 1
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], at + 1)
            else:
                spans.append((first, at + 1))
    return spans


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that meet or overlap as one."""
    whole: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if whole and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(end, whole[-1][1]))
        else:
            whole.append((start, end))
    return whole


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every span, sorted; code points, end exclusive."""
    found = [(match.start(), kind, match.end()) for kind, (_, pattern, group, least) in enumerate(PATTERNS)
             for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
    spans: list[tuple[int, int]] = []
    for candidate in CANDIDATE.finditer(text):
        if not ALLOWED.fullmatch(text, *candidate.span()):
            for characters, least in CLASSES:
                for run in characters.finditer(text, *candidate.span()):
                    spans.extend(random_spans(text, *run.span(), least))
    return sorted(found + [(start, len(PATTERNS), end) for start, end in joined(spans)])


def secrets(text: str | Column) -> Column:
    """Array of (kind, start, end) for a text column, by start, then kind as in KINDS (NULL: as empty)."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(t)]
                          for t in texts])

    return scan(text_or_empty(text))
