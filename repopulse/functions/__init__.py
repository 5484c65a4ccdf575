"""Column expressions shared by all component scores."""

from repopulse.functions.scoring import (
    log_scale,
    normalized,
    presence_flag,
    ratio,
    round2,
    s_shape,
)

__all__ = ["log_scale", "normalized", "presence_flag", "ratio", "round2", "s_shape"]
