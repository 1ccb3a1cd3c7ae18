"""Run control constants: routines, modes, statuses and delete scope types."""

from __future__ import annotations

# The routine that loads the tax totals, and the stage from which its input is fully parsed.
TOTALS_ROUTINE = 7
PARSED_STAGE = 3

INCREMENTAL = "incremental"
INTERVAL = "interval"
HISTORICAL = "historical"
LIST = "list"
RANGE_MODES = (HISTORICAL, INTERVAL, INCREMENTAL)
# A cycle runs from the oldest data to the newest, so that manual corrections are applied last.
MODES = (*RANGE_MODES, LIST)

# Run statuses, and the action recorded in the control log for each.
RUNNING, SUCCEEDED, FAILED, RESTART = 0, 1, 2, 3
ACTIONS = {
    RUNNING: "INICIO",
    SUCCEEDED: "FIMOK",
    FAILED: "FIMERRO",
    RESTART: "REINICIO",
}

# Reasons a run is blocked, based on the run control state or the landed input.
NEVER_REQUESTED = "never_requested"
STILL_RUNNING = "still_running"
AWAITS_RESTART = "awaits_restart"
UNKNOWN_STATUS = "unknown_status"
PARSING_UNFINISHED = "parsing_unfinished"
NO_INPUT = "no_input"
NOT_STAGED = "not_staged"

KEY_RANGE = "key_range"
TIME_RANGE = "time_range"
ID_LIST = "id_list"
NO_SCOPE = "none"
REJECTED = "rejected"


class UnknownModeError(ValueError):
    """Raised when a mode name is not a supported load mode."""


def require_known(mode: str) -> str:
    """Validate and return ``mode``, so that a typo fails instead of looking like an empty load."""
    if mode not in MODES:
        raise UnknownModeError(
            f"unknown mode {mode!r}; choose one of {', '.join(MODES)}"
        )
    return mode
