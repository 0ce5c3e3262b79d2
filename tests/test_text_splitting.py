"""Tests for tokenization during text normalization."""

import string

from tabsmith.functions.text import normalized


def test_punctuation_separates_tokens_when_splitting_on_spaces(frame):
    df = frame(
        "text string", [(f"One{char}the{char} two",) for char in string.punctuation]
    )
    expression = normalized("text", ["the"])
    assert set(df.selectExpr(expression).collect()) == {("one two",)}
    assert ", ' ')), words ->" in expression
