"""Tests for the generic DataFrame operators, checked against plain Python results."""

import json
import math
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from meterlake.operators import duplicates, joins, profiles, ranks
from meterlake.operators.conform import conform
from meterlake.operators.rules import RuleSet
from meterlake.operators.sampling import stratified_sample
from tests.builders import collect_multiset
from tests.plans import operators, physical_plan


class TestConform:
    TARGET_DDL = "id int, fee double, note string"

    def test_matches_names_case_insensitively_and_fills_missing_columns_with_null(
        self, spark
    ):
        df = conform(
            spark.createDataFrame([(1.5, 7)], "FEE double, Id bigint"),
            StructType.fromDDL(self.TARGET_DDL),
        )
        assert df.dtypes == [
            ("id", "int"),
            ("fee", "double"),
            ("note", "string"),
            ("_rescued_data", "string"),
        ]
        assert collect_multiset(df) == {(7, 1.5, None, None): 1}

    def test_rescues_uncastable_values_and_unknown_columns(self, spark):
        data = [(1 << 40, "2.5", None), (1, "free", "x"), (None, None, None)]
        target_schema = StructType.fromDDL(self.TARGET_DDL)
        rows = conform(
            spark.createDataFrame(data, "ID bigint, fee string, `a.b c` string"),
            target_schema,
        ).collect()
        assert [(row.id, row.fee) for row in rows] == [
            (None, 2.5),
            (1, None),
            (None, None),
        ]
        rescued = [
            row["_rescued_data"] and json.loads(row["_rescued_data"]) for row in rows
        ]
        assert rescued == [{"ID": 1 << 40}, {"fee": "free", "a.b c": "x"}, None]


class TestRules:
    RULES = RuleSet(positive="x > 0", small="y IS NULL OR y < 5")

    @pytest.fixture
    def rows(self, spark):
        return spark.createDataFrame(
            [(1, 1), (1, None), (None, 1), (0, 9), (1, 9), (1, 9)], "x int, y int"
        )

    def test_each_row_is_accepted_or_rejected_with_all_failed_rules(self, rows):
        assert collect_multiset(self.RULES.keep(rows)) == {(1, 1): 1, (1, None): 1}
        rejected_df = self.RULES.reject(rows)
        assert collect_multiset(rejected_df) == {
            (None, 1, "positive"): 1,
            (0, 9, "positive,small"): 1,
            (1, 9, "small"): 2,
        }

    def test_funnel_reports_sequential_and_independent_counts(self, rows):
        steps = sorted(map(tuple, self.RULES.funnel(rows).collect()))
        assert steps == [
            (1, "positive", 6, 4, 2, 2, 1, 4 / 6),
            (2, "small", 4, 2, 2, 3, 2, 2 / 6),
        ]

    def test_funnel_lists_every_rule_for_empty_input(self, rows):
        assert collect_multiset(
            self.RULES.funnel(rows.limit(0)), "rows_in", "yield_so_far"
        ) == {(0, None): 2}


class TestJoins:
    @pytest.fixture(params=["broadcast", "shuffled"])
    def is_small(self, request, monkeypatch):
        if request.param == "shuffled":
            monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        return request.param == "broadcast"

    def test_lookup_preserves_all_fact_rows_at_any_size(self, spark, is_small):
        lookup = joins.Lookup(
            spark.createDataFrame(
                [(1, "a"), (2, None), (None, "b")], "id int, name string"
            ),
            "id",
        )
        facts_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "place int")
        joined_df = lookup.attach(facts_df, "place", {"label": "name"})
        assert collect_multiset(joined_df) == {
            (1, "a"): 2,
            (3, None): 1,
            (None, None): 1,
        }
        assert lookup.is_small == is_small

    def test_lookup_rejects_duplicate_keys_at_any_size(self, spark, is_small):
        with pytest.raises(joins.DuplicateKeyError, match=r"\[2\]"):
            joins.Lookup(spark.createDataFrame([(1,), (2,), (2,)], "id int"), "id")

    def test_lookup_over_byte_limit_is_not_broadcast(self, spark, monkeypatch):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
        assert not joins.Lookup(
            spark.createDataFrame([(1, "x" * 200)], "id int, name string"), "id"
        ).is_small

    def test_derived_table_is_broadcast_only_when_small(
        self, spark, is_small, no_automatic_broadcast
    ):
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(3)), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_small
        assert joined_df.count() == 3

    def test_null_safe_join_matches_null_keys(self, spark):
        left_df, right_df = (
            spark.createDataFrame([(None, 1)], f"k int, {name} int") for name in "ab"
        )
        assert collect_multiset(joins.join_null_safe(left_df, right_df, ["k"])) == {
            (None, 1, 1): 1
        }


class TestDuplicates:
    DDL = "source_file string, x int, y string"

    def test_deduplication_treats_nulls_as_equal(self, spark):
        rows = [
            ("b", None, "q"),
            ("b", None, "q"),
            ("B", None, "q"),
            ("a", None, "q "),
            ("a", 1, None),
        ]
        deduplicated_df = duplicates.deduplicate_with_counts(
            spark.createDataFrame(rows, self.DDL), ["x", "y"]
        )
        assert collect_multiset(deduplicated_df) == Counter(
            [(None, "q", 3, 2, "B"), (None, "q ", 1, 1, "a"), (1, None, 1, 1, "a")]
        )

    def test_find_new_rows_compares_values_not_hashes(self, spark):
        # Spark's hash skips nulls, so (1, null) and (null, 1) collide.
        ddl = "source_file string, x int, y int"
        existing_df = spark.createDataFrame([("old", 1, None), ("old", 2, 2)], ddl)
        incoming_rows = [
            ("b", None, 1),
            ("a", None, 1),
            ("a", 1, None),
            ("a", 2, 2),
            ("c", 3, 3),
        ]
        new_df = duplicates.find_new_rows(
            spark.createDataFrame(incoming_rows, ddl), existing_df, ["x", "y"]
        )
        assert collect_multiset(new_df) == {(None, 1, "a"): 1, (3, 3, "c"): 1}

    @pytest.mark.parametrize("incoming_rows", [10, 5_000_000])
    def test_finds_duplicate_candidates_without_shuffle_at_any_batch_size(
        self, spark, incoming_rows
    ):
        existing_df = spark.range(-100_000, 5)
        incoming_df = spark.range(incoming_rows)
        candidates_df = duplicates.find_duplicate_candidates(
            existing_df, incoming_df, ["id"]
        )
        assert not operators(candidates_df)["Exchange"]
        assert collect_multiset(candidates_df, "id") == {
            (row_id,): 1 for row_id in range(5)
        }

    def test_unmatched_existing_hashes_are_filtered_before_aggregation(self, spark):
        with mock.patch.object(duplicates, "sieve", wraps=joins.sieve) as sieve_spy:
            duplicates.find_duplicate_candidates(
                spark.range(100_000), spark.range(-5, 5), ["id"]
            )
        matched_hashes_df = sieve_spy.call_args.args[2]
        plan_nodes = list(operators(matched_hashes_df))
        assert "BroadcastHashJoin" in plan_nodes[: plan_nodes.index("HashAggregate")]
        assert matched_hashes_df.count() == 5

    def test_large_hash_filter_is_compact_and_has_no_false_negatives(self, spark):
        hashes_df = spark.range(500_000).select(xxhash64("id").alias("hash"))
        filtered_df = joins.sieve(spark.range(1_000_000), xxhash64("id"), hashes_df)
        true_positives, false_positives = filtered_df.selectExpr(
            "count_if(id < 500000)", "count_if(id >= 500000)"
        ).first()
        assert true_positives == 500_000 and false_positives < 50
        assert spark.read.parquet(*filtered_df.inputFiles()).count() < 150_000


class TestRanks:
    @pytest.fixture
    def groups(self):
        rng = random.Random(1)
        return {
            "spread": [
                rng.uniform(-1, 1) * 10 ** rng.randint(-5, 9) for _ in range(700)
            ],
            "ties": [rng.choice([-2.0, 0.0, 0.0, 0.2, 0.2001]) for _ in range(300)],
            "extremes": [5e-324, -5e-324, 0.0, 1.7e308, -1.7e308, math.inf],
            None: [4.0],
        }

    @pytest.fixture
    def rows(self, spark, groups):
        data = [
            (key, value) for key, values in groups.items() for value in [*values, None]
        ]
        return spark.createDataFrame(data, "key string, value double")

    def test_values_at_ranks_match_sorted_list(self, rows, groups):
        rank_specs = {
            f"p{percent}": ranks.percentile_rank(percent)
            for percent in (0, 25, 99, 100)
        }
        rank_specs |= {"lower": ranks.lower_middle, "upper": ranks.upper_middle}
        expected = Counter()
        for key, values in groups.items():
            sorted_values, n = sorted(values), len(values)
            positions = [
                0,
                math.ceil(n / 4) - 1,
                math.ceil(99 * n / 100) - 1,
                n - 1,
                (n - 1) // 2,
                n // 2,
            ]
            expected[key, n, *(sorted_values[position] for position in positions)] = 1
        assert (
            collect_multiset(
                ranks.values_at_ranks(rows, ["key"], col("value"), rank_specs, "n")
            )
            == expected
        )

    def test_running_totals_cross_block_boundaries(self, rows, groups):
        counts_df = (
            rows.filter("value IS NOT NULL")
            .groupBy("key", "value")
            .agg(F.count("*").alias("n"))
        )
        for row in ranks.running_totals(counts_df, ["key"], "value", ["n"]).collect():
            values = groups[row.key]
            assert (row.n_through, row.n_total) == (
                sum(value <= row.value for value in values),
                len(values),
            )


class TestProfiles:
    def test_audit_statistics_include_duplicates_and_skip_nulls(self, spark):
        df = spark.createDataFrame(
            [(1.0, ""), (1.0, ""), (4.0, None), (None, None)], "X double, t string"
        )
        metrics = {
            (metric, column): value
            for metric, column, value in profiles.audit(df, ["X"]).collect()
        }
        assert metrics == {
            **{("null_count", "x"): 1, ("null_count", "t"): 2},
            **{("min", "x"): 1, ("max", "x"): 4, ("mean", "x"): 2, ("count", "x"): 3},
            **{
                ("total_rows", "*"): 4,
                ("distinct_rows", "*"): 3,
                ("duplicate_rows", "*"): 1,
            },
        }

    def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(self, spark):
        columns = (
            "id",
            "id % 5000 AS some",
            "if(id % 2 = 0, '', ' ') AS few",
            "int(NULL) AS no",
        )
        df = spark.range(200_000).selectExpr(*columns)
        estimates = dict(
            profiles.profile_distinct_counts(df)
            .select("column_name", "distinct_estimate")
            .collect()
        )
        assert estimates == pytest.approx(
            {"id": 200_000, "some": 5000, "few": 2, "no": 0}, rel=0.05
        )
        duplicated_profile_df = profiles.profile_distinct_counts(
            df.union(df).repartition(3)
        )
        assert (
            dict(
                duplicated_profile_df.select(
                    "column_name", "distinct_estimate"
                ).collect()
            )
            == estimates
        )

    def test_quantiles_are_within_rank_error_bound(self, spark):
        columns = "'a' AS file", "id * 7919 % 300000 AS x", "int(NULL) AS no"
        df = spark.range(300_000, numPartitions=9).selectExpr(*columns)
        quantiles = profiles.profile_quantiles(
            df, "file", ["x", "no"], [1, 50, 99]
        ).collect()
        labels = [(row.column_name, row.pct, row.value_count) for row in quantiles]
        assert labels == [("x", p, 300_000) for p in (1, 50, 99)]
        assert [row.quantile_value for row in quantiles] == pytest.approx(
            [3000, 150_000, 297_000], abs=300
        )


class TestSampling:
    def test_samples_strata_without_replacement_regardless_of_partitioning(self, spark):
        data = (
            [("big", x % 50, x) for x in range(1000)]
            + [("same", 1, 0)] * 300
            + [(None, 2, 5)] * 3
        )
        df = spark.createDataFrame(data, "stratum string, slot int, x int")
        sample_df = stratified_sample(df, "stratum", col("slot"), size=20, seed=3)
        assert collect_multiset(
            sample_df, "stratum", "stratum_rows", "sample_weight"
        ) == {
            ("big", 1000, 50.0): 20,
            ("same", 300, 15.0): 20,
            (None, 3, 1.0): 3,
        }
        assert collect_multiset(sample_df, *df.columns) <= Counter(data)
        assert collect_multiset(sample_df) == collect_multiset(
            stratified_sample(
                df.repartition(7), "stratum", col("slot"), size=20, seed=3
            )
        )

    def test_inclusion_probability_is_uniform_with_duplicate_rows(self, spark):
        # Each stratum has six copies of one row plus four unique rows, spread unevenly over two slots.
        stratum_rows = [(0, 0)] * 6 + [(0, 1), (1, 2), (1, 3), (1, 4)]
        df = spark.createDataFrame(
            [(s, *row) for s in range(3000) for row in stratum_rows],
            "stratum int, slot int, x int",
        )
        sample_df = stratified_sample(df, "stratum", col("slot"), size=3, seed=0)
        mean_counts = {
            x: count / 3000 for (x,), count in collect_multiset(sample_df, "x").items()
        }
        assert mean_counts == pytest.approx(
            {0: 1.8, 1: 0.3, 2: 0.3, 3: 0.3, 4: 0.3}, abs=0.035
        )
