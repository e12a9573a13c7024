"""``DataFrame -> DataFrame`` building blocks used by the jobs."""

from thermolex.operators.aggregate import Policy, count_by, mean_by, policy_mean
from thermolex.operators.dedup import latest_per_key
from thermolex.operators.rank import top_n, top_n_per_group
from thermolex.operators.tokenize import line_words, piece_words

__all__ = [
    "Policy",
    "count_by",
    "latest_per_key",
    "line_words",
    "mean_by",
    "piece_words",
    "policy_mean",
    "top_n",
    "top_n_per_group",
]
