"""Broken pages are parsed in time proportional to their length."""

from __future__ import annotations

import time

import pytest

from subledger.llm import html_extraction


def all_text(node):
    return [word for part in node.parts for word in (part.split() if isinstance(part, str) else all_text(part))]


@pytest.mark.parametrize("unit", ["<a ", "<a title=\"", "<!", "<b><p>text", "<i></u>", "<script>", "< ", "<a b='\">"])
def test_broken_markup_of_a_megabyte_takes_seconds(unit):
    began = time.monotonic()
    html_extraction.parse(f"<p>start</p>{unit * (1_000_000 // len(unit))}")
    assert time.monotonic() - began < 20


def test_quotes_matter_only_in_attribute_values():
    page = "<p title='a > b'>one</p><p class=\"x\"\">two</p><p don't>three</p><p>four</p><a href="
    assert all_text(html_extraction.parse(page)) == ["one", "two", "three", "four"]
