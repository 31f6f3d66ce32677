"""Attribution using a first-order Markov chain over marketing channels.

Only transition counting scales with the data volume. A chain has one state per channel, and channels are free text, so
there may be thousands of states. Chains are therefore stored as sparse edge lists, and their scenarios, one per
channel, are distributed across tasks. `by` lists the grouping columns that identify a chain.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import month_of
from brewledger.functions.numeric import clip
from brewledger.operators import absorption
from brewledger.operators.frames import union_all
from brewledger.operators.hot_keys import SLICE_COLUMN
from brewledger.operators.journeys import (
    JOURNEY_SLICE_KEY,
    TOUCH_ORDER,
    with_journey_slice_id,
)
from brewledger.operators.ranking import with_nearest_non_null
from brewledger.operators.series import pct_of_group_total
from brewledger.sources.scratch import stored

cloudpickle.register_pickle_by_value(absorption)

START = "(start)"
CONVERSION = "(conversion)"
NO_CONVERSION = "(null)"
DEFAULT_STEPS = 500
EDGE_KEY = ["from_state", "to_state"]
TOLERANCE = 1e-9
MOVES_PER_TASK, TASKS_PER_CORE = 500, 8


def count_transitions(steps: DataFrame) -> DataFrame:
    """Count state transitions per `entry_month`, the month of a journey's first touch.

    Transitions are pre-aggregated within each journey slice, leaving its first touch, its last touch and one row per
    distinct transition. Only those rows are shuffled by customer to link consecutive slices.
    If no journey needs slicing, both stages reuse a single shuffle by customer.
    """
    sliced = with_journey_slice_id(steps)
    if sliced.where(col(SLICE_COLUMN) > 0).isEmpty():
        sliced = sliced.repartition("customer_key")
    slice_window = Window.partitionBy(*JOURNEY_SLICE_KEY).orderBy(*TOUCH_ORDER)
    previous_channel = lag("channel").over(slice_window)
    slice_transitions = sliced.select(
        *JOURNEY_SLICE_KEY,
        "is_converter",
        "channel",
        *alias_columns(
            previous=previous_channel,
            opened_on=when(previous_channel.isNull(), col("touchpoint_date")),
            closes=lead("channel").over(slice_window).isNull(),
        ),
    )
    journey_window = Window.partitionBy("customer_key").orderBy(
        SLICE_COLUMN, isnotnull("previous"), "closes"
    )
    linked = (
        slice_transitions.groupBy(*slice_transitions.columns)
        .count()
        .withColumns(
            {
                "entry_month": month_of(first("opened_on").over(journey_window)),
                "source": coalesce(
                    "previous", lag("channel", default=START).over(journey_window)
                ),
                "ending": when(
                    lead("channel").over(journey_window).isNull(), _absorbing_state()
                ),
            }
        )
    )
    edge_structs = array(
        struct(*alias_columns(from_state="source", to_state="channel")),
        struct(*alias_columns(from_state="channel", to_state="ending")),
    )
    edges = linked.select(
        "entry_month", inline(edge_structs), col("count").alias("transitions")
    )
    return _sum_transitions(edges.where(isnotnull("to_state")), ["entry_month"])


def transition_probabilities(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalise transition counts into probabilities per group. The two absorbing states have no outgoing rows."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy(*by, "from_state"))
    return _sum_transitions(counts, by).withColumn(
        "probability", col("transitions") / outgoing_total
    )


def path_outcomes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count paths and converters from the transitions out of `START` and into `CONVERSION`."""
    transitions = col("transitions")
    return counts.groupBy(*by).agg(
        *alias_columns(
            path_count=zeroifnull(F.sum(when(col("from_state") == START, transitions))),
            converter_count=zeroifnull(
                F.sum(when(col("to_state") == CONVERSION, transitions))
            ),
        )
    )


def markov_credit(
    counts: DataFrame, by: Sequence[str] = (), steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Credit each channel by its removal effect: the drop in conversion probability if all journeys reaching it fail."""
    removal_effect = clip(
        1 - try_divide("removed_probability", "base_probability"), 0.0, 1.0
    )
    evaluated = evaluate_chains(counts, by, steps)
    return evaluated.withColumn("removal_effect", removal_effect).withColumn(
        "credit_pct", pct_of_group_total("removal_effect", by)
    )


def evaluate_chains(
    counts: DataFrame, by: Sequence[str] = (), steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Run each chain for `steps` steps, both in full and with each `channel` removed.

    `unsettled` is the probability that the full chain has not reached an absorbing state by then.
    """

    def evaluate(states: pd.Index, edges: np.ndarray, channels: range) -> pd.DataFrame:
        sources, targets, transitions = edges = edges[:3]
        base_probability, unsettled = absorption.run(edges, len(states), steps)
        return pd.DataFrame({"channel": states[channels]}).assign(
            path_count=transitions[sources == absorption.START].sum(),
            converter_count=transitions[targets == absorption.CONVERSION].sum(),
            base_probability=base_probability,
            removed_probability=[
                absorption.run(edges, len(states), steps, channel)[0]
                for channel in channels
            ],
            unsettled=unsettled,
        )

    result_ddl = (
        "channel string, path_count long, converter_count long, base_probability double, removed_probability double, "
        "unsettled double"
    )
    return _evaluate_per_channel(
        _sum_transitions(counts, by).withColumn("spliced", lit(START)),
        by,
        evaluate,
        result_ddl,
    )


def find_conversion_rate_mismatches(evaluated: DataFrame) -> DataFrame:
    """Return the rows of chains that do not reproduce their observed conversion rate. The result should be empty."""
    difference = try_divide("converter_count", "path_count") - col("base_probability")
    return evaluated.where(
        ~difference.between(-TOLERANCE, col("unsettled") + TOLERANCE)
    )


def evaluate_spliced_chains(
    touches: DataFrame, counts: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Compute `base_probability` and `unsettled` for the chain with each channel `spliced` out of all paths.

    This is a negative control. Splicing changes no path's outcome, so each chain must keep the same conversion
    probability, which is why the removal effect treats a channel's journeys as lost instead. A spliced chain consists
    of the transitions that do not involve the channel, plus the channel's `bridges`.
    """

    def evaluate(states: pd.Index, edges: np.ndarray, channels: range) -> pd.DataFrame:
        def run_spliced_chain(channel: int) -> tuple[float, float]:
            edge_mask = np.isin(edges[3], (absorption.START, channel)) & (
                edges[:2] != channel
            ).all(axis=0)
            return absorption.run(edges[:3, edge_mask], len(states), steps)

        results = pd.DataFrame(
            map(run_spliced_chain, channels),
            columns=["base_probability", "unsettled"],
            dtype=float,
        )
        return results.assign(spliced=states[channels])

    edges_df = _sum_transitions(
        union_all([counts.withColumn("spliced", lit(START)), bridges(touches)]),
        ["spliced"],
    )
    return _evaluate_per_channel(
        edges_df,
        (),
        evaluate,
        "spliced string, base_probability double, unsettled double",
    )


def bridges(steps: DataFrame) -> DataFrame:
    """For each run of consecutive touches in one channel, return the transition from the state before to the state after."""

    def with_previous(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return with_nearest_non_null(
            df, "customer_key", TOUCH_ORDER, output_col, col(input_col)
        ).fillna(START, output_col)

    steps = with_journey_slice_id(steps).select(
        *JOURNEY_SLICE_KEY, *TOUCH_ORDER, "channel", _absorbing_state().alias("ending")
    )
    runs = stored(
        with_previous(steps, "channel", "previous").where(
            col("previous") != col("channel")
        )
    )
    inner_edges = with_previous(runs, "previous", "from_state").where(
        col("previous") != START
    )
    last_run = struct(
        *alias_columns(spliced="channel", from_state="previous", to_state="ending")
    )
    final_edges = (
        runs.groupBy("customer_key")
        .agg(max_by(last_run, struct(*TOUCH_ORDER)).alias("run"))
        .select("run.*")
    )
    edges = final_edges.unionByName(
        inner_edges.select(
            "from_state", *alias_columns(spliced="previous", to_state="channel")
        )
    )
    return edges.withColumn("transitions", lit(1))


def _evaluate_per_channel(
    moves: DataFrame,
    by: Sequence[str],
    evaluate: Callable[[pd.Index, np.ndarray, range], pd.DataFrame],
    result_ddl: str,
) -> DataFrame:
    """Distribute each chain's channels round-robin across tasks, replicating all of the chain's edges to each task.

    Chains with more edges get more tasks. `evaluate` receives the states, an edge array and the task's channels as
    state indices. The array's rows are the sources, targets, counts and the `spliced` channel that each edge bypasses,
    which is `START` for edges of the original chain.
    """

    def evaluate_group(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
        *chain_key, task_id, task_count = key
        reserved_states = [START, CONVERSION, NO_CONVERSION]
        states = pd.Index(
            [
                *reserved_states,
                *sorted({*edges.from_state, *edges.to_state} - {*reserved_states}),
            ]
        )
        sources, targets, spliced = (
            states.get_indexer(edges[column]) for column in (*EDGE_KEY, "spliced")
        )
        # Sort the edges so every task sums in the same order and identical scenarios give identical floating-point results.
        edge_array = np.stack([sources, targets, edges.transitions, spliced])[
            :, np.lexsort((spliced, targets, sources))
        ]
        result = evaluate(
            states,
            edge_array,
            range(len(reserved_states) + task_id, len(states), task_count),
        )
        return result.assign(**dict(zip(by, chain_key)))

    cores = moves.sparkSession.sparkContext.defaultParallelism
    num_tasks = least(
        ceil(count("*").over(Window.partitionBy(*by)) / MOVES_PER_TASK),
        lit(TASKS_PER_CORE * cores),
    )
    replicated = moves.withColumn("tasks", num_tasks).withColumn(
        "task", explode(sequence(lit(0), col("tasks") - 1))
    )
    schema = StructType([*moves.select(*by).schema, *StructType.fromDDL(result_ddl)])
    group_cols = [*by, "task", "tasks"]
    return (
        replicated.repartition(cores, *group_cols)
        .groupBy(*group_cols)
        .applyInPandas(evaluate_group, schema)
    )


def _absorbing_state() -> Column:
    return when(col("is_converter"), CONVERSION).otherwise(NO_CONVERSION)


def _sum_transitions(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by, *EDGE_KEY).agg(F.sum("transitions").alias("transitions"))
