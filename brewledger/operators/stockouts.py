"""Stockout detection and demand imputation.

No source table records stockouts, so they are inferred from zero-sales runs that are improbably long given the
flavour's baseline share of sales.

The operators expect a demand grid with consecutive days. `by` lists additional grouping columns, such as the store,
that split it into independent grids. A flavour's active days are those on which it is listed (`is_alive`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from brewledger.functions.columns import alias_columns, global_window
from brewledger.functions.money import money_sum
from brewledger.functions.numeric import change_pct, pct

MIN_RUN_DAYS = 5
MIN_P_VALUE = 1e-300


def zero_runs(
    grid: DataFrame,
    min_days: int = MIN_RUN_DAYS,
    prior_days: int = 30,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find runs of active days with no shop sales, ranked longest first, with the average daily lines before each."""
    trailing_avg = avg("line_count").over(
        _flavor_window(by).rowsBetween(-prior_days, -1)
    )
    runs = _aggregate_zero_sales_runs(
        grid,
        by,
        min_days,
        {"prior": trailing_avg},
        {"prior_lines_per_day": min_by("prior", "demand_date")},
    )
    rank_window = Window.partitionBy(*by).orderBy(
        desc("run_days"), "flavor", "start_date"
    )
    return runs.withColumn("length_rank", row_number().over(rank_window).cast("long"))


def detect_stockouts(
    grid: DataFrame,
    by: Sequence[str] = (),
    min_days: int = MIN_RUN_DAYS,
    baseline_days: int = 45,
    min_reference_days: int = 20,
    alpha: float = 0.01,
    min_expected_lines: float = 20,
) -> DataFrame:
    """Test each zero-sales run against the sales expected from the other flavours' volume during the run.

    The flavour's baseline share is estimated from its active days within `baseline_days` of the run. A run is a
    stockout if zero sales are significant under a Poisson model, after Bonferroni correction, and at least
    `min_expected_lines` lines were expected. If the grid includes shipments, `shipped_ratio` compares actual with
    expected shipments, which continue as usual in a real shop stockout.
    """
    measures = [
        name
        for name in ("line_count", "shop_units", "shipped_units")
        if name in grid.columns
    ]
    helper_cols = {"days": lit(1)} | {
        f"other_{name}": _other_flavors_total(name, by) for name in measures
    }
    runs = _with_run_and_baseline_sums(
        grid.withColumns(helper_cols),
        [*measures, *helper_cols],
        by,
        min_days,
        baseline_days,
    )
    run_stats = {
        "reference_days": col("days_around").cast("int"),
        "expected_lines": _expected_sales("line_count", col("other_line_count_during")),
        "unit_share": _expected_sales("shop_units", lit(1)),
        "expected_units": _expected_sales("shop_units", col("other_shop_units_during")),
    }
    if "shipped_units" in measures:
        expected_shipped = _expected_sales(
            "shipped_units", col("other_shipped_units_during")
        )
        run_stats["shipped_ratio"] = when(
            expected_shipped > 0, col("shipped_units_during") / expected_shipped
        )
    testable_runs = runs.filter(col("days_around") >= min_reference_days).select(
        *by, "flavor", "start_date", "end_date", *alias_columns(**run_stats)
    )
    expected_lines = col("expected_lines")
    p_value = least(
        exp(-expected_lines) * count("*").over(Window.partitionBy(*by)), lit(1.0)
    )
    return testable_runs.withColumns(
        {
            "p_adjusted": when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
            "is_stockout": (p_value < alpha) & (expected_lines >= min_expected_lines),
        }
    )


def impute_demand(
    grid: DataFrame,
    tested_runs: DataFrame,
    proximity_days: int = 60,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `corrected_units`, imputed on stockout days as `unit_share` times the other flavours' observed sales."""
    stockout_days = tested_runs.filter("is_stockout").select(
        *by,
        "flavor",
        "unit_share",
        *alias_columns(
            demand_date=explode(sequence("start_date", "end_date")),
            stockout_start="start_date",
        ),
    )
    imputation_cols = {
        "corrected_units": coalesce(
            col("unit_share") * _other_flavors_total("shop_units", by), "shop_units"
        ),
        "near_stockout": count("stockout_start").over(
            _flavor_window(by).rowsBetween(-proximity_days, proximity_days)
        )
        > 0,
    }
    return (
        grid.join(stockout_days, [*by, "flavor", "demand_date"], "left")
        .withColumns(imputation_cols)
        .drop("unit_share")
    )


def lost_sales(grid: DataFrame, tested_runs: DataFrame) -> DataFrame:
    """Estimate each stockout's lost revenue as its lost units times the flavour's average shop price."""
    revenue = money_sum("shop_eur")
    prices = (
        grid.groupBy("flavor")
        .agg(
            *alias_columns(
                shop_eur=revenue, avg_price_eur=try_divide(revenue, F.sum("shop_units"))
            )
        )
        .withColumn("all_shop_eur", F.sum("shop_eur").over(global_window()))
    )
    lost_eur = col("expected_units") * col("avg_price_eur")
    return (
        tested_runs.filter("is_stockout")
        .join(prices, "flavor")
        .select(
            concat_ws("_", "flavor", "start_date").alias("stockout_id"),
            "flavor",
            "start_date",
            "end_date",
            *alias_columns(
                run_days=datediff("end_date", "start_date") + 1,
                lost_units="expected_units",
                avg_price_eur="avg_price_eur",
                lost_eur=lost_eur,
                revenue_share_pct=pct(lost_eur, "all_shop_eur"),
            ),
            "shipped_ratio",
        )
    )


def with_ground_truth(
    stockouts: DataFrame, tested_runs: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Add `lines_estimated` to the `lost_sales` output, plus `lines_real` and `error_pct` where ground truth exists."""
    join_keys = ["flavor", "start_date"]
    score_cols = ["lines_estimated", "lines_real", "error_pct"]
    return stockouts.join(
        score_detections(tested_runs, ground_truth), join_keys, "left"
    ).select(*stockouts.columns, *score_cols)


def imputed_value(imputed_demand: DataFrame) -> DataFrame:
    """Compute `imputed_eur`, the revenue added by imputation per flavour, to cross-check the `lost_sales` total."""
    added_units = F.sum(col("corrected_units") - col("shop_units"))
    avg_price = try_divide(money_sum("shop_eur"), F.sum("shop_units"))
    return imputed_demand.groupBy("flavor").agg(
        (added_units * avg_price).alias("imputed_eur")
    )


def stockout_alerts(grid: DataFrame, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    """Return zero-sales runs during which the flavour was still shipped to subscribers.

    `alert_date` is the first day on which the run had both lasted `min_days` and included a shipment.
    """
    first_shipment = F.min(when(col("shipped_units") > 0, col("demand_date")))
    shipment_aggs = {
        "first_shipment": first_shipment,
        "shipped_units": F.sum("shipped_units"),
    }
    runs = _aggregate_zero_sales_runs(grid, (), min_days, {}, shipment_aggs).filter(
        isnotnull("first_shipment")
    )
    alert_date = greatest(date_add("start_date", min_days - 1), "first_shipment")
    return runs.select(
        "flavor",
        "start_date",
        "end_date",
        alert_date.alias("alert_date"),
        "shipped_units",
    )


def score_detections(tested_runs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Score detections against known stockouts (`flavor`, `start_date`, `lines_real`) by flavour and start date."""
    join_keys = ["flavor", "start_date"]
    detections = tested_runs.filter("is_stockout").select(
        *join_keys, col("expected_lines").alias("lines_estimated")
    )
    outcome = (
        when(isnull("lines_real"), "false_positive")
        .when(isnull("lines_estimated"), "miss")
        .otherwise("hit")
    )
    return ground_truth.join(detections, join_keys, "full").select(
        *join_keys,
        outcome.alias("outcome"),
        "lines_real",
        "lines_estimated",
        change_pct("lines_estimated", "lines_real").alias("error_pct"),
    )


def detection_summary(scores: DataFrame) -> DataFrame:
    """Return one row of confusion matrix counts and the aggregate error in lost lines over all true stockouts."""
    outcome = col("outcome")
    estimated_lines = zeroifnull(F.sum(when(outcome == "hit", col("lines_estimated"))))
    actual_lines = zeroifnull(F.sum("lines_real"))
    return scores.agg(
        *alias_columns(
            real_count=count_if(outcome != "false_positive"),
            detected_count=count_if(outcome != "miss"),
            true_positives=count_if(outcome == "hit"),
            false_positives=count_if(outcome == "false_positive"),
            false_negatives=count_if(outcome == "miss"),
            real_lines=actual_lines,
            estimated_lines=estimated_lines,
            aggregate_error_pct=change_pct(estimated_lines, actual_lines),
        )
    )


def _flavor_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "flavor").orderBy("demand_date")


def _other_flavors_total(measure: str, by: Sequence[str]) -> Column:
    return F.sum(measure).over(Window.partitionBy(*by, "demand_date")) - col(measure)


def _expected_sales(measure: str, other_volume: Column) -> Column:
    """Estimate the flavour's sales as `other_volume` times its baseline ratio to the other flavours' sales."""
    return (
        col(f"{measure}_around").cast("double")
        * other_volume
        / greatest(f"other_{measure}_around", lit(1))
    )


def _with_run_and_baseline_sums(
    grid: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    min_days: int,
    baseline_days: int,
) -> DataFrame:
    """Return zero-sales runs with each column summed over the run (`_during`) and over its baseline (`_around`).

    The baseline is the active days within `baseline_days` before and after the run. Its sum is a difference of running
    totals, so the grid is scanned once and never joined back to the runs.
    """
    start_window, end_window = (
        _flavor_window(by).rowsBetween(Window.unboundedPreceding, offset)
        for offset in (-baseline_days - 1, baseline_days)
    )
    daily_cols, run_aggs = {}, {}
    for name in columns:
        active_value = when(col("is_alive"), col(name))
        daily_cols[f"{name}_behind"] = zeroifnull(
            F.sum(active_value).over(start_window)
        )
        daily_cols[f"{name}_ahead"] = F.sum(active_value).over(end_window)
        range_total = max_by(f"{name}_ahead", "demand_date") - min_by(
            f"{name}_behind", "demand_date"
        )
        run_aggs[f"{name}_during"] = F.sum(name)
        run_aggs[f"{name}_around"] = range_total - F.sum(name)
    return _aggregate_zero_sales_runs(grid, by, min_days, daily_cols, run_aggs)


def _aggregate_zero_sales_runs(
    grid: DataFrame,
    by: Sequence[str],
    min_days: int,
    daily_cols: dict[str, Column],
    run_aggs: dict[str, Column],
) -> DataFrame:
    """Add `daily_cols`, group consecutive active zero-sales days into runs (gaps and islands) and apply `run_aggs`."""
    is_zero_sales = col("is_alive") & (col("line_count") == 0)
    run_id = count_if(~is_zero_sales).over(
        _flavor_window(by).rowsBetween(Window.unboundedPreceding, 0)
    )
    run_bounds = alias_columns(
        start_date=F.min("demand_date"),
        end_date=F.max("demand_date"),
        run_days=count("*").cast("int"),
    )
    return (
        grid.withColumns({**daily_cols, "_run": run_id})
        .filter(is_zero_sales)
        .groupBy(*by, "flavor", "_run")
        .agg(*run_bounds, *alias_columns(**run_aggs))
        .filter(col("run_days") >= min_days)
        .drop("_run")
    )
