"""Configuration for a screening run."""

from dataclasses import dataclass

from riskgrove.errors import ConfigError


@dataclass(frozen=True)
class ScreeningConfig:
    """Parameters for data loading, customer filtering and model training.

    Attributes:
        contamination_rate: Fraction of training customers to flag, in (0, 0.5].
        n_estimators: Number of isolation trees.
        random_state: Seed for all randomness, so that runs are reproducible for audits.
        n_rows_to_load: Maximum number of rows to load, in source order; None loads all rows.
        min_transactions_per_customer: Customers with fewer transactions are excluded.
        max_samples: Number of customers sampled to train each tree.
        single_precision: Round amounts to 32-bit floats first, to reproduce runs that stored them as float32.
    """

    contamination_rate: float = 0.01
    n_estimators: int = 200
    random_state: int = 42
    n_rows_to_load: int | None = None
    min_transactions_per_customer: int = 1
    max_samples: int = 256
    single_precision: bool = False

    def __post_init__(self):
        if not 0 < self.contamination_rate <= 0.5:
            raise ConfigError(
                f"contamination_rate must lie in (0, 0.5], not {self.contamination_rate}"
            )
        for name in ("n_estimators", "max_samples"):
            if getattr(self, name) < 1:
                raise ConfigError(f"{name} must be positive, not {getattr(self, name)}")


DEFAULTS = ScreeningConfig()
