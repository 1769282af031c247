"""Job settings: the period the jobs cover, the region box and the cleaning
rule. Defaults are the project's own constants."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar quarters, e.g. 2022 Q1 to 2023 Q1."""

    first_year: int = 2022
    first_quarter: int = 1
    last_year: int = 2023
    last_quarter: int = 1

    @property
    def first_index(self) -> int:
        return self.first_year * 4 + self.first_quarter - 1

    @property
    def last_index(self) -> int:
        return self.last_year * 4 + self.last_quarter - 1

    def quarters(self) -> list[tuple[int, int]]:
        return [(i // 4, i % 4 + 1)
                for i in range(self.first_index, self.last_index + 1)]


@dataclass(frozen=True)
class Box:
    """Region box in degrees; all four bounds are inclusive."""

    min_lat: float = -33.0
    max_lat: float = 5.0
    min_lon: float = -73.0
    max_lon: float = -34.0


# Network types and the surrogate key each gets in the delivery layer.
NETWORK_TYPES = [(1, "fixed"), (2, "mobile")]

DEFAULT_PERIOD = Period()
DEFAULT_BOX = Box()

# The outlier rule keeps a value when value <= SIGMA_K * population sigma.
SIGMA_K = 3.0

# Cleaning profiles: "intended" tests all five measures and reads the first
# vertex; "literal" tests devices only and uses the earlier delivery patterns.
INTENDED = "intended"
LITERAL = "literal"
