"""Token files, periodic runs and spelling variants against plain computations, odd rows included."""

import collections
import os
import random
import re
import struct

import numpy as np
import pytest

from nightledger.llm import periodic_runs, spelling
from nightledger.llm.words import mix

# Token files -----------------------------------------------------------------

#: Made up to hold every kind of boundary between parts of a text.
MARKED_TEXTS = ["it's O'Neil's 12'3 can't. x'S y'LL 's' don't,x", "x́, é́! 3⃣ ²½ a̸ ≮ -́ 1́", "ΑΣ Σ. ΟΔΟΣ İstanbul K Å", "a<|endoftext|> b <|startoftext|>", "a\x00\x01b\x1cc\x85d\xa0e"]


# Periodic runs ---------------------------------------------------------------


def plain_runs(words, least=12):
    """Every period is tried at every place; of the periods of a stretch the smallest stays."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def knotted(draw):
    """A sequence of few different numbers that copies and repeats its own parts."""
    out = []
    while len(out) < 250:
        if out and draw.random() < 0.6:
            a = draw.randrange(len(out))
            out += out[a : draw.randint(a, len(out))] * draw.randint(1, 4)
        else:
            out += [draw.randrange(2) for _ in range(draw.randint(1, 20))]
    return out[:500]


def test_runs_match_a_search_of_all_periods():
    draw = random.Random(8)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 400:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = [k.bit_count() & 1 for k in range(600)]
    halves = [0, 1] * 60 + [0] + [0, 1] * 70 + [0] + [0, 1] * 40
    for words in [[], [1], [0] * 11, [0] * 12, fibonacci[-1], thue_morse, halves, *(knotted(draw) for _ in range(300))]:
        found = periodic_runs.find_runs(mix(np.array(words, np.uint64) + np.uint64(99)))
        assert [(start, end - start, period) for start, end, period in found.tolist()] == plain_runs(words)


# Spelling variants -----------------------------------------------------------


def plain_forms(texts, times=10):
    counts = collections.Counter()
    for text in texts:
        counts.update(w for w in (re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")) if len(w) >= 7)
    known = {w: n for w, n in counts.items() if n >= 2}
    near = {w: set() for w in known}
    for a in known:
        for i in range(len(a)):
            shorter = a[:i] + a[i + 1 :]
            if shorter in known:
                near[a].add(shorter)
                near[shorter].add(a)
            near[a].update(b for b in known if len(b) == len(a) and b != a and b[:i] == a[:i] and b[i + 1 :] == a[i + 1 :])
    best = {w: min(found, key=lambda x: (-known[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if known[x] >= times * known[w]}
    root = {w: w for w in known}
    for w in known:
        while root[w] in form:
            root[w] = form[root[w]]
    return {w: (form.get(w), root[w], n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
