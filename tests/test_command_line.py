"""The refresh command's exit status: 1 when a critical check fails, 2 for an invalid suite."""

from __future__ import annotations

from ledgerline.__main__ import main
from ledgerline.plans.suite import STANDARD_SUITE_YAML
from rowcompare import sf_dir


def test_refresh_exit_codes(spark):
    assert main(["refresh", "--parquet", sf_dir("sf0.001"), "--history", "dq.cli_history"]) == 1
    assert spark.table("dq.cli_history").select("run_id").distinct().count() == 1
    # the odd tables' check definitions repeat a name, so the suite is rejected
    assert main(["refresh", "--parquet", sf_dir("odd"), "--history", "dq.cli_history_odd"]) == 2
    assert not spark.catalog.tableExists("dq.cli_history_odd")


def test_refresh_with_a_yaml_suite(spark):
    code = main(["refresh", "--parquet", sf_dir("sf0.001"), "--checks", STANDARD_SUITE_YAML,
                 "--history", "dq.cli_history_yaml"])
    assert code == 1
    assert spark.table("dq.cli_history_yaml").count() == 14
