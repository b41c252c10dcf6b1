"""A Markov chain per station over the states empty, normal and full."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from dockpulse.functions.times import QUARTER_HOUR, period_index
from dockpulse.operators.readings import occupancy_state
from dockpulse.operators.timeline import (
    explode_day_blocks,
    is_in_own_block,
    block_window,
)
from dockpulse.schemas import STATION_KEY

STATES = ("empty", "normal", "full")
_TRANSITIONS = tuple(product(STATES, STATES))


def forecast_state_probabilities(
    readings_df: DataFrame, num_squarings: int = 3
) -> DataFrame:
    """Forecast state probabilities ``2**num_squarings`` quarter hours ahead.

    Returns one row per station and observed starting state. A quarter hour's state is that of
    its last reading. One-step probabilities are the station's relative transition frequencies
    between consecutive quarter hours; a state with no observed transitions is absorbing.
    """
    matrix_df = _count_transitions(readings_df).withColumns(
        {
            _transition_column_name(*transition): _transition_probability(*transition)
            for transition in _TRANSITIONS
        }
    )
    squared_matrix = {
        _transition_column_name(from_state, to_state): sum(
            col(_transition_column_name(from_state, via_state))
            * col(_transition_column_name(via_state, to_state))
            for via_state in STATES
        )
        for from_state, to_state in _TRANSITIONS
    }
    for _ in range(num_squarings):
        matrix_df = matrix_df.withColumns(squared_matrix)

    def build_forecast(from_state: str) -> Column:
        probabilities = [
            col(_transition_column_name(from_state, to_state)).alias(f"p_{to_state}")
            for to_state in STATES
        ]
        return when(
            col(f"was_{from_state}"),
            struct(lit(from_state).alias("from_state"), *probabilities),
        )

    return matrix_df.select(
        *STATION_KEY, inline(array_compact(array(*map(build_forecast, STATES))))
    )


def _count_transitions(readings_df: DataFrame) -> DataFrame:
    quarter = period_index("ts", QUARTER_HOUR)
    state = col("state")
    next_quarter = lead(quarter).over(block_window())
    states_df = explode_day_blocks(readings_df, look_ahead=QUARTER_HOUR).withColumns(
        {"state": occupancy_state(), "ends_quarter": ~quarter.eqNullSafe(next_quarter)}
    )
    next_state = when(next_quarter == quarter + 1, lead(state).over(block_window()))
    transitions_df = (
        states_df.filter("ends_quarter")
        .withColumn("next_state", next_state)
        .filter(is_in_own_block())
    )
    return transitions_df.groupBy(*STATION_KEY).agg(
        *(bool_or(state == name).alias(f"was_{name}") for name in STATES),
        *(
            count_if((state == from_state) & (col("next_state") == to_state)).alias(
                _transition_column_name(from_state, to_state)
            )
            for from_state, to_state in _TRANSITIONS
        ),
    )


def _transition_probability(from_state: str, to_state: str) -> Column:
    total_transitions = sum(
        col(_transition_column_name(from_state, state)) for state in STATES
    )
    return coalesce(
        try_divide(_transition_column_name(from_state, to_state), total_transitions),
        lit(float(from_state == to_state)),
    )


def _transition_column_name(from_state: str, to_state: str) -> str:
    return f"{from_state}_to_{to_state}"
