"""The star schema described once.

Each code dimension is one :class:`Dimension`: the lookup columns it carries, its natural
key and its surrogate key. Deriving staged members, finding new members, assigning keys
and resolving fact codes are all driven by these descriptions, so the four dimensions
share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass

from eventhouse import schemas


@dataclass(frozen=True)
class Dimension:
    role: str              # short name used for table folders and check reports
    code: str              # natural key, as it appears in staging and the staged fact
    fields: tuple          # lookup columns, natural key included, in table order
    key: str               # integer surrogate key of the production dimension

    @property
    def attributes(self) -> list[str]:
        return [f for f in self.fields if f != self.code]

    @property
    def order(self) -> list[str]:
        """Key-assignment order: the code, then the other columns in table order."""
        return [self.code, *self.attributes]

    @property
    def columns(self) -> list[str]:
        """Production dimension columns: surrogate key, then the lookup columns."""
        return [self.key, *self.fields]


ACTOR_CLASS = Dimension("actor_class", "actcd", tuple(schemas.ACTOR_CLASS_FIELDS), "actor_key")
EVENT_CLASS = Dimension("event_class", "evntcd", tuple(schemas.EVENT_CLASS_FIELDS), "evntcls_key")
LOCATION = Dimension("location", "cntrycd", tuple(schemas.LOCATION_FIELDS), "evntloc_key")
CATEGORY = Dimension("category", "relcd", tuple(schemas.CATEGORY_FIELDS), "evntcat_key")

# In the order the staging job joins the lookups (event class, actor, location, category).
LOOKUP_ORDER = (EVENT_CLASS, ACTOR_CLASS, LOCATION, CATEGORY)
# In the order the fact's surrogate keys appear.
FACT_KEY_ORDER = (ACTOR_CLASS, EVENT_CLASS, LOCATION, CATEGORY)

DIMENSIONS = {d.role: d for d in FACT_KEY_ORDER}
