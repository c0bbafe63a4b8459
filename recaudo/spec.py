"""Campaign parameters shared by every channel list."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from .functions.email import DEFAULT_BRAND
from .functions.stages import SOURCES, STAGES

DISCOUNT_MODES = (None, "Con Descuento", "Sin Descuento")
CHANNELS = ("SMS_NORMAL", "SMS_FLASH")
PHONE_CLASSES = (None, "Celular", "Fijo")

DEFAULT_AS_OF = datetime(2026, 2, 1, 9, 30)


@dataclass(frozen=True)
class CampaignSpec:
    """What a campaign list selects and how it is stamped.

    ``stages`` match ``marca`` exactly after lower-casing the requested values;
    ``sources`` match ``origen`` exactly. ``lo``/``hi`` bound the pre-discount balance.
    ``discount_mode`` keeps accounts with (``Con Descuento``) or without (``Sin
    Descuento``) a discount, or all (None). ``due_date`` keeps one due date.
    ``parts`` fixes the number of output files, which otherwise follows the data.
    ``as_of`` is the send time printed on the list and in folder names. ``plan`` keeps one
    commercial plan (for example ``Equipo``) when given.
    """

    stages: tuple[str, ...] = tuple(STAGES)
    sources: tuple[str, ...] = tuple(SOURCES)
    lo: int = 1
    hi: int = 999999999
    discount_mode: str | None = None
    due_date: date | None = None
    as_of: datetime = DEFAULT_AS_OF
    channel: str = "SMS_NORMAL"
    phone_class: str | None = None
    brand: str = DEFAULT_BRAND
    parts: int | None = None
    plan: str | None = None

    def validated(self) -> "CampaignSpec":
        if not self.stages:
            raise ValueError("at least one stage is required")
        if not self.sources:
            raise ValueError("at least one source is required")
        if self.lo > self.hi:
            raise ValueError(f"balance range is empty: lo={self.lo} > hi={self.hi}")
        if self.discount_mode not in DISCOUNT_MODES:
            raise ValueError(f"unknown discount mode {self.discount_mode!r}")
        if self.channel not in CHANNELS:
            raise ValueError(f"unknown channel {self.channel!r}")
        if self.phone_class not in PHONE_CLASSES:
            raise ValueError(f"unknown phone class {self.phone_class!r}")
        if self.parts is not None and not 1 <= self.parts <= 50:
            raise ValueError("parts must be between 1 and 50")
        return self

    @property
    def stage_values(self) -> list[str]:
        return [s.lower() for s in self.stages]

    def with_(self, **changes) -> "CampaignSpec":
        return replace(self, **changes)
