"""Size limits for choosing execution plans, and argument validation."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

SETTING_PREFIX = "spark.farspan."


@dataclass(frozen=True)
class Limits:
    """Size limits for a single task or broadcast.

    Each field is read from the session config ``spark.farspan.<field>``. A limit never changes
    an exact result: input that exceeds it is split or falls back to a shuffle-based plan.
    """

    #: Maximum values (rows times width) of one group that a single task may hold.
    task_values: int = 2_000_000
    #: Maximum values to broadcast to executors. Eight bytes of text count as one value.
    broadcast_values: int = 2_000_000
    #: Points per side that a task compares pairwise in one step.
    tile_rows: int = 4096
    #: Number of farthest points kept as candidate centers in each traversal pass.
    shortlist_rows: int = 8192
    #: Maximum partial aggregates of one group that a single task may merge.
    fan_in: int = 256

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value < 2:
                raise ValueError(
                    f"{SETTING_PREFIX}{name} must be at least 2, got {value}"
                )

    @classmethod
    def of(cls, df: DataFrame) -> "Limits":
        """Read the limits from the Spark session config of ``df``."""
        conf = df.sparkSession.conf
        return cls(
            *(
                int(conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )

    @property
    def broadcast_bytes(self) -> int:
        """Maximum broadcast size in bytes."""
        return 8 * self.broadcast_values

    def task_rows(self, width: int) -> int:
        """Return the maximum rows per task, given ``width`` values per row."""
        return max(1, self.task_values // width)

    def broadcast_rows(self, width: int) -> int:
        """Return the maximum rows per broadcast, given ``width`` values per row."""
        return max(1, self.broadcast_values // width)


def require_positive(**arguments: int) -> None:
    """Raise ``ValueError`` for the first keyword argument that is less than 1."""
    for name, value in arguments.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")
