"""Find the rows that fail data tests.

All row-level tests on a model share one scan. All uniqueness and relationship tests share one shuffle, with
key counts pre-aggregated map-side. Full rows are read only on request.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rentmart.functions.compact import encode_ids
from rentmart.functions.times import timestamp_literal
from rentmart.models.rules import DEFAULT_RUN_TIME
from rentmart.operators.frames import union_all
from rentmart.operators.joins import lookup_join
from rentmart.quality.checks import DataTest
from rentmart.sources.scratch import materialize


class DataTestResults:
    """The results of running ``tests`` against ``model_dfs``, a mapping of model name to DataFrame.

    With ``keep_keys``, the failing keys are materialized so that fetching their rows does not repeat the shuffle.
    """

    def __init__(
        self,
        model_dfs: Mapping[str, DataFrame],
        tests: Sequence[DataTest],
        run_time: datetime = DEFAULT_RUN_TIME,
        keep_keys: bool = False,
    ):
        self._frames = model_dfs
        self._run_time = run_time
        self._numbers = {test: index for index, test in enumerate(tests)}
        key_tests = [test for test in tests if not test.offence]
        self._keys = self._offending_keys(key_tests) if key_tests else None
        if key_tests and keep_keys:
            self._keys = materialize(self._keys)

    def count(self) -> dict[DataTest, int]:
        """Return the number of failing rows for each test."""
        row_tests = defaultdict(list)
        for test in self._numbers:
            if test.offence:
                row_tests[test.model].append(test)
        failure_dfs = [
            self._offences(model, tests) for model, tests in row_tests.items()
        ]
        if self._keys is not None:
            failure_dfs.append(self._keys.select("number", "failures"))
        counts = dict(
            union_all(failure_dfs).groupBy("number").sum("failures").collect()
        )
        return {test: counts.get(index, 0) for test, index in self._numbers.items()}

    def offending_rows(self, test: DataTest) -> DataFrame:
        """Return the rows of the tested model that fail ``test``."""
        if test.offence:
            return self._timed(test.model).filter(test.offence).drop("run_time")
        keys_df = self._keys.filter(col("number") == self._numbers[test]).select("_key")
        failing_df = lookup_join(
            self._keyed(test, test.model, test.column), keys_df, "_key", "left_semi"
        )
        return failing_df.selectExpr(*self._frames[test.model].columns)

    def _timed(self, model: str) -> DataFrame:
        return self._frames[model].withColumn(
            "run_time", timestamp_literal(self._run_time)
        )

    def _keyed(self, test: DataTest, model: str, column: str) -> DataFrame:
        """Return the model with the tested value encoded as ``_key``, dropping nulls if the test ignores them."""
        if test.kind == "unique_combination":
            key_exprs = ", ".join(f"string({name})" for name in test.key)
            keyed_df = self._frames[model].selectExpr(
                "*", f"to_json(array({key_exprs})) AS _key"
            )
        else:
            keyed_df = (
                self._frames[model]
                .filter(f"{column} IS NOT NULL")
                .selectExpr("*", f"string({column}) AS _key")
            )
        return encode_ids(keyed_df, ["_key"])

    def _offences(self, model: str, tests: Sequence[DataTest]) -> DataFrame:
        """Return one row for each pair of a ``model`` row and a row-level test that it fails."""
        failure_exprs = ", ".join(
            f"if({test.offence}, {self._numbers[test]}, null)" for test in tests
        )
        return (
            self._timed(model)
            .filter(" OR ".join(f"({test.offence})" for test in tests))
            .selectExpr(f"explode(array({failure_exprs})) AS number", "1L AS failures")
            .filter("number IS NOT NULL")
        )

    def _offending_keys(self, tests: Sequence[DataTest]) -> DataFrame:
        """Return the duplicate or orphaned keys for each key test, with their row counts as ``failures``.

        Tests are grouped by parent key (``family``), so a key is shuffled once for both its uniqueness test and
        the relationship tests that reference it. In each group, ``member`` 0 is the parent key and the other
        members are its foreign keys.
        """
        tests_by_key = defaultdict(list)
        for test in tests:
            composite_key = test.key if test.kind == "unique_combination" else None
            tests_by_key[
                test.parent or (test.model, test.column), composite_key
            ].append(test)

        key_dfs, stack_args, max_members = [], [], 1
        for group_id, ((parent_key, _), group_tests) in enumerate(tests_by_key.items()):
            member_dfs = [self._keyed(group_tests[0], *parent_key)]
            for test in group_tests:
                if test.parent:
                    failures_expr = (
                        f"if(family = {group_id} AND nr_0 = 0, nr_{len(member_dfs)}, 0)"
                    )
                    member_dfs.append(self._keyed(test, test.model, test.column))
                else:
                    failures_expr = f"if(family = {group_id} AND nr_0 > 1, nr_0, 0)"
                stack_args.append(f"{self._numbers[test]}, {failures_expr}")
            key_dfs += [
                df.selectExpr(f"{group_id} AS family", f"{i} AS member", "_key")
                for i, df in enumerate(member_dfs)
            ]
            max_members = max(max_members, len(member_dfs))
        return (
            union_all(key_dfs)
            .groupBy("family", "_key")
            .agg(
                *(expr(f"count_if(member = {i}) AS nr_{i}") for i in range(max_members))
            )
            .filter("nr_0 != 1")
            .selectExpr(
                "_key",
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, failures)",
            )
            .filter("failures > 0")
            .select("number", "_key", "failures")
        )
