"""Check the physical plans of scan-heavy queries for performance regressions."""

import re

import pytest

from tallyfit.catalog import all_queries


@pytest.fixture
def plan_of(spark, odd, capsys):
    def explain(query_name):
        result_df = all_queries()[query_name](spark, odd)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("parse_access_log", 0),
        ("scan_csv", 0),
        ("scan_libsvm", 0),
        ("scan_dense_vectors", 0),
        ("tokenize", 0),
        ("hashing_tf", 0),
        ("random_split", 0),
        ("impute_pooled_mean", 0),
        ("minmax_normalize", 0),
        ("assemble_vector", 0),
        ("linear_predict", 0),
        ("word_count", 1),
        ("aggregate_by_key", 1),
        ("access_log_stats", 1),
        ("access_log_rollup", 2),
        ("access_log_client_profile", 2),
        ("approx_frequent_words", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert count_plan_nodes(plan, "Exchange") == n_shuffles
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


@pytest.mark.parametrize(("name", "n_models"), [("text_naive_bayes", 1)])
def test_naive_bayes_scores_with_vectorized_udfs_without_shuffling(
    plan_of, name, n_models
):
    plan = plan_of(name)
    assert count_plan_nodes(plan, "ArrowEvalPython") == n_models and not re.search(
        "Exchange|Join|BatchEvalPython", plan
    )


def test_rollup_runs_on_preaggregated_rows(plan_of):
    assert re.search(r"(?s)\) Exchange.*\) Expand", plan_of("access_log_rollup"))


@pytest.mark.parametrize(
    "name", ["parse_access_log", "access_log_rollup", "access_log_client_profile"]
)
def test_log_regex_is_evaluated_once_per_line(plan_of, name):
    assert plan_of(name).count("regexp_replace") == 1


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<line:string>" in plan_of("access_log_stats")
    assert "ReadSchema: struct<age:float,fare:float>" in plan_of("global_stats")


@pytest.mark.parametrize(
    "name",
    ["scan_csv", "validate_passenger_csv", "validate_access_log", "access_log_rollup"],
)
def test_table_is_scanned_once(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Scan") == 1


def test_filters_are_pushed_down(plan_of):
    assert "Not(EqualTo(line_no,1))" in plan_of("scan_csv")
    assert "In(survived, [0,1])" in plan_of("survival_by_group")


def test_top_requests_applies_group_limit_before_shuffle(plan_of):
    assert count_plan_nodes(plan_of("access_log_top_requests"), "WindowGroupLimit") == 2
