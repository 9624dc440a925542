"""Configuration specific to a hospital network, used as defaults for job parameters."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

VALIDATION_PERIOD = timedelta(days=182)


@dataclass(frozen=True)
class Site:
    """Site configuration, including licensed beds per facility ID and the patient watchlist.

    ``frozen_clock`` overrides the current time so that dashboards can replay a past point in time.
    Stays on or after ``validation_cutoff`` (default: six months ago) validate the risk model.
    """

    facility_beds: Mapping[str, int] = field(default_factory=dict)
    watchlist: Sequence[str] = ()
    frozen_clock: datetime | None = None
    validation_cutoff: date | None = None

    @classmethod
    def load(cls, path: str) -> Site:
        """Load a JSON config file. All fields are optional; dates and timestamps use ISO 8601."""
        parsers = {
            "frozen_clock": datetime.fromisoformat,
            "validation_cutoff": date.fromisoformat,
        }
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        parsed = {
            name: parse(config[name])
            for name, parse in parsers.items()
            if config.get(name)
        }
        return cls(**config | parsed)

    def now(self) -> datetime:
        """Return the dashboard reference time: ``frozen_clock`` or the current UTC time."""
        return self.frozen_clock or datetime.now(timezone.utc)

    def yesterday(self) -> date:
        """Return the latest date fully covered by the nightly exports."""
        return self.now().date() - timedelta(days=1)

    def cutoff(self) -> date:
        """Return the start date of the validation holdout period."""
        return self.validation_cutoff or self.now().date() - VALIDATION_PERIOD


_site = Site()


def current_site() -> Site:
    """Return the process-wide site config (default: no beds, no watchlist, system clock)."""
    return _site


def use_site(site: Site) -> None:
    """Set the site config that provides defaults for subsequent jobs in this process."""
    global _site
    _site = site
