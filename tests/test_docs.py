"""Check that the documented queries match the query registry."""

import re
from pathlib import Path

from furrow.registry import all_queries


def test_every_query_is_documented_once():
    text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", text, re.MULTILINE) == list(all_queries())
