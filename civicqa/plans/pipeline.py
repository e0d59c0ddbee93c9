"""The service-request pipeline: raw -> staged -> flagged -> fact, dimension, summary.

Layers stay lazy; Catalyst fuses staging, flagging and the fact filter into
one scan-and-project stage with no shuffle.  Only the marts are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicqa.operators.checks import Relation
from civicqa.operators.dimension import canonical_names
from civicqa.operators.flags import any_blocking, clean_fact, flag_requests
from civicqa.operators.staging import stage_requests
from civicqa.operators.summaries import quality_summary

STAGED_VIEW = "staged_requests"
FLAGGED_VIEW = "flagged_requests"


@dataclass
class Layers:
    raw: DataFrame
    staged: DataFrame
    flagged: DataFrame

    @property
    def fact(self) -> DataFrame:
        return clean_fact(self.flagged)

    @property
    def dimension(self) -> DataFrame:
        return canonical_names(self.staged)

    @property
    def summary(self) -> DataFrame:
        return quality_summary(self.flagged)

    def relations(self, fact: DataFrame | None = None, dimension: DataFrame | None = None) -> dict[str, Relation]:
        """Check relations.  Staged, flagged and (unless stored) fact rows share one base scan."""
        blocked = self.flagged.where(any_blocking())
        if fact is None:
            fact_rel = Relation(self.flagged, ~any_blocking(), {"blocked": any_blocking()})
        else:
            fact_rel = Relation(fact, None, {"blocked": blocked})
        return {
            "staged": Relation(self.flagged),
            "flagged": Relation(self.flagged),
            "fact": fact_rel,
            "dimension": Relation(dimension if dimension is not None else self.dimension),
        }

    def expose(self) -> "Layers":
        """Make the staged and flagged layers queryable by name in SQL."""
        self.staged.createOrReplaceTempView(STAGED_VIEW)
        self.flagged.createOrReplaceTempView(FLAGGED_VIEW)
        return self


def build_layers(raw: DataFrame, strict: bool = True) -> Layers:
    staged = stage_requests(raw, strict)
    return Layers(raw, staged, flag_requests(staged))


def with_created_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("created_month", F.date_format("created_at", "yyyy-MM"))
