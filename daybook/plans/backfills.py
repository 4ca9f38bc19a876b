"""Backfill requests to delete, reload or add missing data for selected dates of a target table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Any

from daybook.plans.dates import as_date, build_date_ranges
from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, SliceColumns, Slices

_REQUEST_CONFIG_KEYS = {
    "target",
    "source",
    "action",
    "dates",
    "start",
    "end",
    "countries",
}


class BackfillAction(str, Enum):
    DELETE = "delete"
    RELOAD = "reload"
    ONLY_NEW = "only_new"


@dataclass(frozen=True)
class BackfillRequest:
    """An action to apply to slices of a target. All actions except delete need a source table."""

    target: str
    slices: Slices
    action: BackfillAction = BackfillAction.RELOAD
    source: str | None = None

    def __post_init__(self):
        if not self.target:
            raise ValueError("a backfill request needs a target")
        if BackfillAction(self.action) != BackfillAction.DELETE and not self.source:
            raise ValueError("a request that loads rows needs a source")


def requests_from_config(
    config: Mapping[str, Any] | Sequence[Mapping[str, Any]],
    by: SliceColumns = DEFAULT_SLICE_COLUMNS,
) -> list[BackfillRequest]:
    """Build backfill requests from parsed JSON containing one request or a list of them.

    Each requires a `target` and may set a `source`, an `action`, a list of `dates`, a range from
    `start` to `end`, and `countries`. Unknown keys are rejected, as a typo could widen a delete.
    """
    requests = []
    for entry in [config] if isinstance(config, Mapping) else config:
        if unknown_keys := sorted(set(entry) - _REQUEST_CONFIG_KEYS):
            raise ValueError(f"unknown settings in a backfill request: {unknown_keys}")
        date_ranges = build_date_ranges(
            map(as_date, entry.get("dates", ())),
            as_date(entry.get("start")),
            as_date(entry.get("end")),
        )
        requests.append(
            BackfillRequest(
                target=entry.get("target"),
                slices=Slices.of(date_ranges, entry.get("countries"), by),
                action=BackfillAction(entry.get("action", BackfillAction.RELOAD)),
                source=entry.get("source"),
            )
        )
    return requests
