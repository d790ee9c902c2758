"""Page layouts, scripts and values that simple rules get wrong."""

import re

import pyarrow as pa
import pytest

from nightledger.llm import  quality_rules


def rejected(text):
    return [rule.name for rule in quality_rules.RULES if rule.rejects(quality_rules.TextStatistics(pa.array([text])))[0]]


@pytest.mark.parametrize("first,last,stop", [(0x4E00, 0x9FA5, "。"), (0x3042, 0x3093, "。"), (0x0E01, 0x0E2E, " ")])
def test_prose_without_spaces_is_kept(first, last, stop):
    import random

    draw = random.Random(first)
    text = stop.join("".join(chr(draw.randint(first, last)) for _ in range(60)) for _ in range(50))
    assert rejected(text) == []
    assert rejected("x" * 400 + " " + text[:5]) != []
