"""Tests for the operators that preprocess LLM training text."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpus")
