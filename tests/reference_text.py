"""Plain-Python statements of the tokenizer, cleaning and scoring rules,
used to check the Spark expressions row by row."""

from __future__ import annotations

import math

PUNCTUATION = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _wordish(c: str) -> bool:
    return c.isalpha() or c.isdecimal() or c == "_"


def tokenize(text: str) -> list[str]:
    s = text.lower()
    out, i, n = [], 0, len(s)
    while i < n:
        c = s[i]
        if c.isspace():
            i += 1
        elif s.startswith("http://", i) or s.startswith("https://", i):
            j = i
            while j < n and not s[j].isspace():
                j += 1
            out.append(s[i:j])
            i = j
        elif c == "@" and i + 1 < n and _wordish(s[i + 1]):
            j = i + 1
            while j < n and _wordish(s[j]):
                j += 1
            out.append(s[i:j])
            i = j
        elif _wordish(c):
            j = i
            while j < n and _wordish(s[j]):
                j += 1
            word = s[i:j]
            if word.endswith("n") and s.startswith("'t", j) and not (j + 2 < n and s[j + 2].isalpha()):
                if len(word) > 1:
                    out.append(word[:-1])
                out.append("n't")
                i = j + 2
            else:
                out.append(word)
                i = j
        else:
            out.append(c)
            i += 1
    return out


def clean(tokens: list[str], stops: set[str]) -> list[str]:
    return [t for t in tokens if not (t in stops or t in PUNCTUATION or t == "rt"
                                      or "http" in t or t.startswith("@"))]


def score(tokens: list[str], lexicon: dict[str, tuple[str, float]]) -> tuple[float, ...]:
    s = []
    for i, t in enumerate(tokens):
        kind, v = lexicon.get(t, (None, 0.0))
        if kind != "valence":
            s.append(0.0)
            continue
        prev = [lexicon.get(p) for p in tokens[max(0, i - 3):i]]
        boost = sum(w for k, w in filter(None, prev) if k == "booster")
        value = v + math.copysign(1.0, v) * boost if v != 0 else 0.0
        for k, w in filter(None, prev):
            if k == "negator":
                value *= w
        s.append(value)
    total = sum(s)
    pos = sum(x + 1 for x in s if x > 0)
    neg = sum(1 - x for x in s if x < 0)
    neu = sum(1 for x in s if x == 0)
    mass = pos + neg + neu
    if mass == 0:
        return 0.0, 0.0, 0.0, 0.0
    return neg / mass, neu / mass, pos / mass, total / math.sqrt(total * total + 15)
