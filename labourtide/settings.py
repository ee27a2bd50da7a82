"""Run configuration: analysis years, sizing parameters and the random seed."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. The defaults describe the 2020 employment shock.

    Attributes:
        first_year: First year that the panel covers.
        last_year: Last year that the panel covers.
        baseline_year: Last year before the shock; scores are relative to it.
        shock_year: Year of the shock.
        recovery_year: Year in which recovery is measured.
        break_year: First year collected with the changed questionnaire.
        horizon: Number of years to forecast.
        cohort_size: Number of regions in each of the most and least manufacturing-heavy cohorts.
        outlier: Region whose influence on the cohort comparison is reported, usually the capital.
        seed: Random seed for sampling and bootstrapping.
        plausible_growth: Maximum deviation of annual log growth from the region's typical growth before it is flagged.
        bucket_bytes: Bytes of raw feed per bucket of a revised table. A batch reads only the buckets of its regions.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        poll_seconds: Polling interval for new files; 0 stops the stream once all available files are processed.
    """

    first_year: int = 2013
    last_year: int = 2025
    baseline_year: int = 2019
    shock_year: int = 2020
    recovery_year: int = 2023
    break_year: int = 2021
    horizon: int = 3
    cohort_size: int = 3
    outlier: str = "Ombrevia"
    seed: int = 0
    plausible_growth: float = 0.25
    bucket_bytes: int = 256 << 20
    files_per_batch: int = 1000
    poll_seconds: int = 0

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("first_year must not be after last_year")
        if not self.baseline_year < self.shock_year < self.recovery_year:
            raise ValueError(
                "baseline_year, shock_year and recovery_year must be in ascending order"
            )
        if (
            min(self.horizon, self.cohort_size, self.bucket_bytes, self.files_per_batch)
            < 1
        ):
            raise ValueError(
                "horizon, cohort_size, bucket_bytes and files_per_batch must be at least 1"
            )

    @property
    def years(self) -> list[int]:
        """All years covered by the panel."""
        return list(range(self.first_year, self.last_year + 1))

    @property
    def forecast_years(self) -> list[int]:
        """The years in the forecast horizon, starting after ``last_year``."""
        return list(range(self.last_year + 1, self.last_year + self.horizon + 1))

    @property
    def milestones(self) -> dict[int, str]:
        """Mapping of the baseline, shock and recovery years to their employment column names."""
        years = (self.baseline_year, self.shock_year, self.recovery_year)
        return {year: f"employed_{year}" for year in years}


DEFAULTS = Settings()
