"""Cohort retention curves, retention projections and lifetime value (LTV).

The panel is scanned once and aggregated to counts per cohort and age. All later steps use those counts, whose row
count is bounded by the calendar. `by` lists the grouping columns that identify a curve.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from brewledger.functions.columns import is_true, alias_columns, global_window
from brewledger.functions.dates import month_diff
from brewledger.functions.money import money_mean, money_sum
from brewledger.functions.numeric import change_pct, clip, pct
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.ranking import average_rank
from brewledger.operators.series import is_in_last_n

CHANNEL_MIN_COHORT = 10
POOLED_MIN_COHORT = 30
NICHE_MIN_COHORT = 5
TAIL_AGES = 6
HORIZON_MONTHS = 36
TAIL_HAZARD_RANGE = (0.001, 0.5)
RETENTION_FLOOR = 1e-6


def exclude_gifts(df: DataFrame) -> DataFrame:
    """Filter out gift subscriptions, which expire by design and would otherwise count as churn."""
    return df.filter(~col("gifted"))


def cohort_counts(
    panel: DataFrame, by: Sequence[str] = (), active_col: str = "is_active_eom"
) -> DataFrame:
    """Count `retained` subscriptions per cohort and age. Ages with no rows for a cohort are omitted."""
    return panel.groupBy(*by, "cohort_month", "age").agg(
        count_if(active_col).alias("retained")
    )


def retention_curve(
    counts: DataFrame,
    by: Sequence[str] = (),
    min_cohort: Column | int = CHANNEL_MIN_COHORT,
    recency_halflife: float | None = None,
    tail_ages: int = TAIL_AGES,
) -> DataFrame:
    """Compute retention per age as the retained count divided by the initial size of the cohorts observed at that age.

    Later ages are based on fewer, older cohorts, so the curve can rise; `is_rising` and a negative `tail_hazard` flag
    this. If `recency_halflife` is set, cohort weights decay exponentially from the latest cohort, with that half-life
    in months.
    """
    cohorts = _filter_by_cohort_size(counts, by, min_cohort).withColumn(
        "weight", lit(1.0)
    )
    if recency_halflife:
        latest_cohort = F.max("cohort_month").over(Window.partitionBy(*by))
        cohorts = cohorts.withColumn(
            "weight",
            F.pow(0.5, month_diff(latest_cohort, "cohort_month") / recency_halflife),
        )
    weighted_retained, weighted_size = (
        F.sum(col(name) * col("weight")) for name in ("retained", "cohort_size")
    )
    curve = cohorts.groupBy(*by, "age").agg(
        *alias_columns(
            cohort_count=count("*"),
            starters=F.sum("cohort_size"),
            retained=F.sum("retained"),
            retention=try_divide(weighted_retained, weighted_size),
        )
    )
    curve = curve.withColumn("hazard", _hazard(by)).withColumn(
        "is_rising", is_true(col("hazard") < 0)
    )
    return _with_tail_hazard(curve, by, tail_ages)


def interpolate_retention(
    panel: DataFrame, by: Sequence[str] = (), tail_ages: int = TAIL_AGES
) -> DataFrame:
    """Build retention curves, filling ages missing from the panel by linear interpolation."""
    age_window = Window.partitionBy(*by).orderBy("observed_age")
    observed = retention_curve(cohort_counts(panel, by), by).withColumnRenamed(
        "age", "observed_age"
    )
    age_gap, delta = (
        lead(column).over(age_window) - col(column)
        for column in ("observed_age", "retention")
    )
    intervals = observed.withColumns(
        {"gap": coalesce(age_gap, lit(1)), "rise": zeroifnull(delta)}
    )
    step = col("step")
    interpolated = intervals.withColumn(
        "step", explode(sequence(lit(0), col("gap") - 1))
    ).select(
        *by,
        *alias_columns(
            age=col("observed_age") + step,
            is_interpolated=step > 0,
            cohort_count=when(step == 0, col("cohort_count")).otherwise(0),
            retention=col("retention") + col("rise") * step / col("gap"),
        ),
    )
    return _with_tail_hazard(
        interpolated.withColumn("hazard", _hazard(by)), by, tail_ages
    )


def project_retention(
    curve: DataFrame,
    by: Sequence[str] = (),
    horizon: int = HORIZON_MONTHS,
    min_cohorts: int = 6,
    tail_ages: int = TAIL_AGES,
) -> DataFrame:
    """Project a non-increasing retention curve of exactly `horizon` ages.

    Uses the running minimum of the observed curve up to the last age with at least `min_cohorts` cohorts.
    Later ages are extrapolated by exponential decay at the mean tail hazard.
    """
    age = col("age")
    curve_window = Window.partitionBy(*by)
    last_supported_age = F.max(when(col("cohort_count") >= min_cohorts, age)).over(
        curve_window
    )
    reliable_curve = curve.select(
        *by,
        "age",
        *alias_columns(
            retention=F.min("retention").over(curve_window.orderBy("age")),
            last_reliable_age=coalesce(
                last_supported_age, F.max(age).over(curve_window)
            ),
        ),
    ).filter(age <= col("last_reliable_age"))
    tail_hazard = clip(col("tail_hazard"), *TAIL_HAZARD_RANGE)
    ages_to_add = when(age == col("last_reliable_age"), horizon - 1 - age).otherwise(0)
    return (
        _with_tail_hazard(
            reliable_curve.withColumn("hazard", _hazard(by)), by, tail_ages
        )
        .filter(age < horizon)
        .withColumn("beyond", explode(sequence(lit(0), ages_to_add)))
        .select(
            *by,
            *alias_columns(
                age=age + col("beyond"),
                retention=col("retention") * F.pow(1 - tail_hazard, "beyond"),
                is_extrapolated=col("beyond") > 0,
                last_reliable_age="last_reliable_age",
                tail_hazard=tail_hazard,
            ),
        )
    )


def lifetime_value(
    panel: DataFrame, projection: DataFrame, by: Sequence[str], mature_age: int = 12
) -> DataFrame:
    """Compute three LTV estimates: projected, observed to date, and observed for subscriptions reaching `mature_age`.

    Projected LTV is revenue per active month (ARPU) times the area under the retention curve. Observed LTV is biased
    low because recent subscriptions are right-censored, and mature LTV is biased high by survivorship.
    """
    is_active = col("is_active_eom")
    subscription_totals = panel.groupBy(*by, "subscription_id").agg(
        *alias_columns(
            total_eur=money_sum("recognized_eur"),
            active_eur=money_sum(when(is_active, col("recognized_eur"))),
            active_months=count_if(is_active),
            is_mature=F.max("age") >= mature_age,
        )
    )
    observed = subscription_totals.groupBy(*by).agg(
        *alias_columns(
            subscription_count=count("*"),
            arpu_eur=try_divide(money_sum("active_eur"), F.sum("active_months")),
            ltv_observed_eur=money_mean("total_eur"),
            ltv_mature_eur=money_mean(when(col("is_mature"), col("total_eur"))),
        )
    )
    expected = projection.groupBy(*by).agg(
        *alias_columns(
            expected_months=F.sum("retention"),
            retention_12m_pct=retention_at(12) * 100,
            retention_24m_pct=retention_at(24) * 100,
        )
    )
    return observed.join(expected, list(by), "left").select(
        *by,
        "subscription_count",
        "arpu_eur",
        "expected_months",
        "retention_12m_pct",
        "retention_24m_pct",
        (col("arpu_eur") * col("expected_months")).alias("ltv_projected_eur"),
        "ltv_observed_eur",
        "ltv_mature_eur",
    )


def ltv_ranking(ltv: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank groups by projected and by mature LTV. If both agree, the ranking is not an artefact of the projection."""
    max_ltv, min_ltv = (
        agg_func("ltv_projected_eur").over(global_window())
        for agg_func in (F.max, F.min)
    )
    return ltv.select(
        *by,
        "ltv_projected_eur",
        "ltv_mature_eur",
        *alias_columns(
            projected_rank=average_rank("ltv_projected_eur", global_window()),
            mature_rank=average_rank("ltv_mature_eur", global_window()),
            spread_pct=change_pct(max_ltv, min_ltv),
        ),
    )


def retention_at(age: int) -> Column:
    """Return an aggregate expression for a curve's retention at the given age."""
    return F.max(when(col("age") == age, col("retention")))


def with_survival(df: DataFrame, curve: DataFrame, months_ahead: int) -> DataFrame:
    """Add retention at each row's `age` and `months_ahead` later, plus the conditional survival probability.

    Expects a single curve, which is extrapolated past its last age at its tail hazard. An empty curve yields no rows.
    """
    curve_summary = curve.agg(
        *alias_columns(
            curve=sort_array(collect_list(struct("age", "retention")))["retention"],
            last_age=F.max("age"),
            tail_hazard=F.max("tail_hazard"),
        )
    )

    def estimate_retention(age: Column) -> Column:
        observed_age = least(age, "last_age")
        decayed = get("curve", observed_age) * F.pow(
            1 - col("tail_hazard"), age - observed_age
        )
        return when(age <= 0, 1.0).otherwise(greatest(decayed, lit(RETENTION_FLOOR)))

    current = estimate_retention(col("age"))
    future = estimate_retention(col("age") + months_ahead)
    joined = cross_join_summary(df, curve_summary).filter(isnotnull("last_age"))
    return joined.select(
        *df.columns,
        *alias_columns(
            retention_now=current,
            retention_ahead=future,
            survival_ratio=future / current,
        ),
    )


def survival_outlook(
    panel: DataFrame, cutoff: date, months_ahead: int = 6, recency_halflife: float = 12
) -> DataFrame:
    """Estimate survival for each subscription active in the `cutoff` month, using only data up to the cutoff."""
    history = panel.filter(col("month_start") <= cutoff)
    curve = retention_curve(cohort_counts(history), recency_halflife=recency_halflife)
    active = history.filter(
        (col("month_start") == cutoff.replace(day=1)) & col("is_active_eom")
    )
    return with_survival(active.select("subscription_id", "age"), curve, months_ahead)


def retention_spread(curves: DataFrame, group_col: str) -> DataFrame:
    """Return the best and worst retaining groups per age and their spread in percentage points.

    Ties are broken by ascending group name.
    """
    retention = col("retention")
    return curves.groupBy("age").agg(
        *alias_columns(
            curve_count=count("*"),
            best=min_by(group_col, struct(-retention, group_col)),
            worst=min_by(group_col, struct(retention, group_col)),
            spread_pp=(F.max(retention) - F.min(retention)) * 100,
        )
    )


def retention_tail(
    curve: DataFrame, by: Sequence[str] = (), tail_ages: int = 14
) -> DataFrame:
    """Return each curve's last ages with cohort counts and age-over-age change, to diagnose an unreliable tail."""
    delta = col("retention") - lag("retention").over(
        Window.partitionBy(*by).orderBy("age")
    )
    flagged = curve.withColumns(
        {"change_pp": delta * 100, "is_late": is_in_last_n(tail_ages, by, "age")}
    )
    return flagged.filter("is_late").select(
        *by, "age", "cohort_count", "retention", "change_pp", "tail_hazard"
    )


def compare_retention(state: DataFrame) -> DataFrame:
    """Compare four pairs of retention curves (`a` vs. `b`): pauses, gifts, the welcome discount and machine trials.

    `state` must include a `from_trial` column. It is aggregated once for all eight curves.
    """
    counts = state.groupBy(
        "gifted", "had_welcome_discount", "from_trial", "cohort_month", "age"
    ).agg(
        *alias_columns(
            active=count_if("is_active_eom"), active_net=count_if("is_active_net")
        )
    )
    is_paid = ~col("gifted")
    is_discounted = col("had_welcome_discount")
    from_trial = col("from_trial")

    def tag_curve(
        comparison: str,
        side: str,
        condition: Column,
        count_col: str = "active",
        min_size: int = POOLED_MIN_COHORT,
    ) -> Column:
        fields = alias_columns(
            comparison=lit(comparison),
            side=lit(side),
            min_cohort=lit(min_size),
            retained=count_col,
        )
        return when(condition, struct(*fields))

    curve_tags = array(
        tag_curve("pauses", "a", is_paid, count_col="active_net"),
        tag_curve("pauses", "b", is_paid),
        tag_curve("gift", "a", ~is_paid, min_size=NICHE_MIN_COHORT),
        tag_curve("gift", "b", is_paid),
        tag_curve("discount", "a", is_paid & is_discounted),
        tag_curve("discount", "b", is_paid & ~is_discounted),
        tag_curve("machine", "a", is_paid & from_trial, min_size=NICHE_MIN_COHORT),
        tag_curve("machine", "b", is_paid & ~from_trial),
    )
    curve_counts = (
        counts.select("cohort_month", "age", inline(array_compact(curve_tags)))
        .groupBy("comparison", "side", "min_cohort", "cohort_month", "age")
        .agg(F.sum("retained").alias("retained"))
    )
    pivot_aggs = [
        F.max(when(col("side") == side, col(measure))).alias(f"{measure}_{side}")
        for measure in ("retention", "hazard")
        for side in ("a", "b")
    ]
    return (
        retention_curve(curve_counts, ["comparison", "side"], col("min_cohort"))
        .groupBy("comparison", "age")
        .agg(*pivot_aggs)
        .withColumn("gap_pp", (col("retention_a") - col("retention_b")) * 100)
    )


def cohort_matrix(counts: DataFrame, min_cohort: int = POOLED_MIN_COHORT) -> DataFrame:
    """Compute retention per cohort and age, with the cohort-year mean and flags for each age's best and worst cohort."""
    age_window = Window.partitionBy("age")
    cells = _filter_by_cohort_size(counts, (), min_cohort).select(
        "cohort_month",
        "age",
        "cohort_size",
        "retained",
        pct("retained", "cohort_size").alias("retention_pct"),
    )
    ranked = cells.withColumns(
        {
            "is_best": row_number().over(
                age_window.orderBy(desc("retention_pct"), "cohort_month")
            )
            == 1,
            "is_worst": row_number().over(
                age_window.orderBy("retention_pct", "cohort_month")
            )
            == 1,
        }
    )
    year_mean = avg("retention_pct").over(
        Window.partitionBy("age", year("cohort_month"))
    )
    return ranked.select(
        *cells.columns, year_mean.alias("year_mean_pct"), "is_best", "is_worst"
    )


def revenue_retention(
    panel: DataFrame,
    min_cohort: int = POOLED_MIN_COHORT,
    stable_age_range: tuple[int, int] = (3, 18),
) -> DataFrame:
    """Compute logo, gross MRR and billable MRR retention per age.

    The gap between logo and gross retention is due to plan mix; the gap between gross and billable is due to pauses.
    """
    is_active = col("is_active_eom")
    billable_mrr = col("contracted_mrr_eur")
    counts = panel.groupBy("cohort_month", "age").agg(
        *alias_columns(
            retained=count_if(is_active),
            gross=money_sum(when(is_active, billable_mrr + col("paused_mrr_eur"))),
            billable=money_sum(when(is_active, billable_mrr)),
        )
    )
    cohorts = _filter_by_cohort_size(
        counts.withColumn("opening_gross", _at_age_zero("gross", ())), (), min_cohort
    )
    opening_mrr = money_sum(when(col("retained") > 0, col("opening_gross")))
    curves = cohorts.groupBy("age").agg(
        *alias_columns(
            logo_pct=pct(F.sum("retained"), F.sum("cohort_size")),
            gross_pct=pct(money_sum("gross"), opening_mrr),
            billable_pct=pct(money_sum("billable"), opening_mrr),
        )
    )
    mix_effect = col("logo_pct") - col("gross_pct")
    pause_effect = col("gross_pct") - col("billable_pct")
    is_stable_age = col("age").between(*stable_age_range)
    total_mix, total_pause = (
        F.sum(when(is_stable_age, effect)).over(global_window())
        for effect in (mix_effect, pause_effect)
    )
    return curves.withColumns(
        {
            "mix_effect_pp": mix_effect,
            "pause_effect_pp": pause_effect,
            "pause_share_pct": pct(total_pause, total_mix + total_pause),
        }
    )


def _at_age_zero(measure: str, by: Sequence[str]) -> Column:
    return F.max(when(col("age") == 0, col(measure))).over(
        Window.partitionBy(*by, "cohort_month")
    )


def _filter_by_cohort_size(
    counts: DataFrame, by: Sequence[str], min_cohort: Column | int
) -> DataFrame:
    return counts.withColumn("cohort_size", _at_age_zero("retained", by)).filter(
        col("cohort_size") >= min_cohort
    )


def _hazard(by: Sequence[str]) -> Column:
    previous_age_window = Window.partitionBy(*by).orderBy("age").rangeBetween(-1, -1)
    return 1 - try_divide("retention", F.max("retention").over(previous_age_window))


def _with_tail_hazard(curve: DataFrame, by: Sequence[str], tail_ages: int) -> DataFrame:
    curve_window = Window.partitionBy(*by)
    is_in_tail = count("hazard").over(curve_window.orderBy(desc("age"))) <= tail_ages
    return (
        curve.withColumn("late_hazard", when(is_in_tail, col("hazard")))
        .withColumn("tail_hazard", zeroifnull(avg("late_hazard").over(curve_window)))
        .drop("late_hazard")
    )
