"""Helpers that the operators on texts share."""

import pandas as pd

from cohortlens.llm.frames import ROWS_AT_ONCE, results_in_parts


def test_results_are_handed_on_before_all_texts_are_done():
    done = []
    parts = results_in_parts(pd.Series(["a", None] * ROWS_AT_ONCE), lambda text: done.append(text) or (text, len(text)), ["text", "n"])
    first = next(parts)
    assert len(first) == len(done) == ROWS_AT_ONCE
    rows = pd.concat([first, *parts])
    assert rows.text.tolist() == ["a", ""] * ROWS_AT_ONCE and rows.n.sum() == ROWS_AT_ONCE
