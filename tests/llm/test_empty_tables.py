"""Operators without documents return no rows, with the columns that they always have."""

import pytest

from riverbed.llm.chunked_bpe import decode, encode
from riverbed.llm.credentials import redact_secrets, scan_secrets
from riverbed.llm.fertility import judge_documents, keep_good
from riverbed.llm.licences import scan_licences
from riverbed.llm.prefix_counts import prefix_counts, token_budget

OPERATORS = [judge_documents, keep_good, lambda docs: decode(encode(docs)), scan_secrets, redact_secrets, scan_licences, token_budget, prefix_counts]


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_documents(make_docs, operator):
    empty, one = operator(make_docs([])), operator(make_docs([(1, None)]))
    assert empty.collect() == [] and empty.columns == one.columns
