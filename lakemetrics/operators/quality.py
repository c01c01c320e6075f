"""Data-quality gates that run before a job writes anything."""

from __future__ import annotations

from dataclasses import dataclass


class QualityGateError(RuntimeError):
    """A data-quality check failed; nothing was written."""


@dataclass(frozen=True)
class GateReport:
    """Outcome of the row-retention and non-empty checks for one input."""
    rows_in: int
    rows_out: int
    min_ratio: float = 0.95

    @property
    def retention(self) -> float | None:
        return None if self.rows_in == 0 else self.rows_out / self.rows_in

    @property
    def retention_passed(self) -> bool:
        # Exactly the minimum ratio passes; zero of zero passes.
        return self.rows_out >= self.min_ratio * self.rows_in

    @property
    def non_empty_passed(self) -> bool:
        return self.rows_out > 0

    @property
    def passed(self) -> bool:
        return self.retention_passed and self.non_empty_passed

    def enforce(self, what: str = "output") -> "GateReport":
        """Raise :class:`QualityGateError` when either check fails."""
        if not self.retention_passed:
            raise QualityGateError(
                f"{what}: data loss, {self.rows_out} of {self.rows_in} rows kept "
                f"(minimum ratio {self.min_ratio})")
        if not self.non_empty_passed:
            raise QualityGateError(f"{what}: no rows produced")
        return self


def gate_row_retention(rows_in: int, rows_out: int, min_ratio: float = 0.95) -> GateReport:
    """Retention check: fails when fewer than ``min_ratio`` of the input rows remain."""
    return GateReport(rows_in, rows_out, min_ratio)
