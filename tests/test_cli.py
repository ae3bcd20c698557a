"""End-to-end CLI tests, starting from an empty directory."""

import json
import shlex

import pytest

from shopmart.cli import main
from shopmart.schemas import ORDERS, TOP_PRODUCTS
from tests.support import write_landing_file, collect_sorted_rows


@pytest.fixture
def shopmart(landing, warehouse, folder, capsys):
    """Provide a CLI runner that returns stdout. {L} and {W} expand to --landing and --warehouse."""

    def run_cli(command: str, exit_code: int = 0) -> str:
        path_options = {
            "L": f"--landing {landing}",
            "W": f"--warehouse {warehouse.location}",
        }
        command_line = command.format(
            **path_options, raw=warehouse.location / "raw", out=folder
        )
        assert main(shlex.split(command_line)) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_two_day_pipeline_end_to_end(spark, shopmart, landing, folder):
    shopmart("generate {L} --date 2024-03-01 --orders 200")
    assert "false" not in shopmart("validate {L}")
    assert "2024-03-01" in shopmart("run {L} {W} --strict")
    assert "resent" in shopmart("files {L} {W}")

    shopmart("ingest {L} {W} --date 2024-03-02 --generate --strict")
    shopmart("increment {W} --after 2024-03-01")
    assert "700" in shopmart("sql {W} 'SELECT count(*) FROM stg_orders'")
    assert "mart_customer_ltv" in shopmart("counts {W}")

    shopmart("sql {W} 'SELECT * FROM stg_orders' --save-to {out}/all")
    shopmart("files {L} {W} --save-to {out}/files")
    assert spark.read.parquet(str(folder / "all")).count() == 700
    assert spark.read.parquet(str(folder / "files")).count() == len(
        landing.file_names()
    )

    shopmart(
        "export {W} --output {out}/short --days 1 --top-products 3 --top-customers 12"
    )
    for report, expected_count in {
        "revenue": 1,
        "products": 3,
        "customers": 12,
    }.items():
        assert spark.read.json(str(folder / "short" / report)).count() == expected_count
    shopmart("export {W} --output {out}/dashboard")
    shopmart("upsert {W} --dates 2024-03-02 --output {out}/latest")
    shopmart("query revenue_anomaly_days --data {raw} --save-to {out}/days")
    assert spark.read.json(str(folder / "dashboard" / "revenue")).count() == 2
    assert spark.read.parquet(str(folder / "latest")).count() == 500
    assert spark.read.parquet(str(folder / "days")).count() == 2
    assert "2024-03-02" in shopmart(
        "stream load_checks --data {raw} --output {out}/checks"
    )


def test_inspect_and_repair_redelivered_file(
    spark, shopmart, warehouse, landing, folder
):
    header = "order_id,customer_id,total_amount,order_status,shipping_address"
    write_landing_file(
        landing, "orders_2024-03-01.csv", header, "1,5,4.00,PAID,Main St"
    )
    shopmart("daily --date 2024-03-01 {L} {W}")
    write_landing_file(
        landing, "orders_2024-03-01.csv", header, "1,5,6.25,PAID,Main St", "2,5,a lot"
    )
    write_landing_file(landing, "orders_2024-03-01_1.csv", "channel", "web")
    assert "a lot" in shopmart("bad-values {L}")
    assert "total_amount" in shopmart("preview {L} {W}")
    assert "6.25" in shopmart("repair {L} {W}")
    assert "unknown_column" in shopmart("refused {W}")
    spark.range(5, 6).toDF("customer_id").write.parquet(str(folder / "ids"))
    shopmart("erase {W} --ids {out}/ids")
    assert collect_sorted_rows(warehouse.staged(ORDERS), "shipping_address") == [
        (None,),
        (None,),
    ]


def test_run_minimal_requires_no_input(shopmart, warehouse, landing):
    assert "$" in shopmart("run-minimal {L} {W} --date 2024-03-01")
    assert warehouse.read(ORDERS.staging).count() == 500
    assert warehouse.read(TOP_PRODUCTS).count() == 20
    assert (landing / "orders" / "execution_date=2024-03-01").file_names()


def test_train_saves_model_and_backtest_scores(shopmart, small_shop, folder, caplog):
    shopmart(f"train revenue_forecast --data {small_shop} --output {{out}}/model")
    assert (folder / "model").file_names() == ["backtest.json", "model.json"]
    assert "Back-test absolute error" in caplog.text


@pytest.mark.parametrize(
    ("model", "window"),
    [
        ("revenue_forecast", "learning_weeks=2"),
        ("repeat_purchase_model", "learning_periods=1"),
        ("customer_value_forecast", "habit_days=20"),
    ],
)
def test_lookback_window_changes_score_but_not_baseline(
    shopmart, small_shop, folder, model, window
):
    scores = []
    for name, option in (("usual", ""), ("other", f"--windows {window}")):
        shopmart(f"train {model} --data {small_shop} --output {{out}}/{name} {option}")
        scores.append(json.loads((folder / name / "backtest.json").read_text()))
    assert scores[0]["score"] != scores[1]["score"]
    assert scores[0]["baseline"] == pytest.approx(scores[1]["baseline"])


def test_failures_exit_nonzero_and_log_reason(shopmart, caplog):
    shopmart("export {W} --output {out}/dashboard", exit_code=1)
    assert "has no table mart_revenue_daily" in caplog.text
    shopmart("transform {W} --strict", exit_code=1)
    assert "Failed checks: freshness" in caplog.text
