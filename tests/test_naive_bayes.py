"""Tests for Naive Bayes classification."""

from math import sqrt

import numpy as np
import pytest
from tallyfit.plans.texts import text_naive_bayes
from tests.support import settings, collect_tuples, write_tables

ENTRIES_SCHEMA = "label double, feature int, value double"


def test_class_without_training_examples_keeps_its_prior(spark, tmp_path):
    data_dir = write_tables(tmp_path, short_texts=[(1, "a", 1.0), (2, "b", None)])
    assert collect_tuples(text_naive_bayes(spark, data_dir)) == [
        (2, 1.0, pytest.approx(2 / 3))
    ]
