"""Column expressions shared by the operators."""

from cabstar.functions.trip import (
    calendar_columns,
    charge_total,
    exact_mean,
    exact_sum,
    file_month,
    mean_of_parts,
    nan_to_null,
    pickup_day_name,
    pickup_day_number,
    to_money,
    trip_duration,
)
