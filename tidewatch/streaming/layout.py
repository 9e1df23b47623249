"""State partitioning for streaming jobs. The layout affects performance, never results or when they are emitted."""

from __future__ import annotations

from dataclasses import dataclass, replace

_EVENTS_PER_GROUP = 2000
_SLICES_PER_PACKET = 16
_YEAR = 365 * 24 * 3600


@dataclass(frozen=True)
class StateLayout:
    """Partitioning settings that are fixed on a job's first run because its checkpointed state depends on them.

    Attributes:
        tasks: Number of state partitions, each processed by one task.
        shards_per_task: Number of shards per task into which the streaming rules hash the keys.
        slice_seconds: Event-time span of one state group. Longer slices mean fewer Python calls.
        min_shares: A key is split when it has more than ``1 / max(tasks, min_shares)`` of the incoming rows.
        min_crowd: Keys with this many rows or fewer are never split.
        packet_seconds: Event-time span of one packet of buffered rows or window counts.
    """

    tasks: int
    shards_per_task: int = 4
    slice_seconds: int = 60
    min_shares: int = 8
    min_crowd: int = 32
    packet_seconds: int = 60

    @property
    def shards(self) -> int:
        return self.tasks * self.shards_per_task

    @property
    def shares(self) -> int:
        return max(self.tasks, self.min_shares)

    def for_backlog(self, event_count: int, span_seconds: int) -> StateLayout:
        """Return a copy of this layout tuned for a backlog of ``event_count`` events over ``span_seconds``."""
        slice_seconds = (
            max(span_seconds, 60)
            * self.tasks
            * _EVENTS_PER_GROUP
            // max(event_count, 1)
            + 1
        )
        packet_seconds = slice_seconds * _SLICES_PER_PACKET
        return replace(
            self,
            shards_per_task=1,
            slice_seconds=slice_seconds,
            packet_seconds=min(packet_seconds, _YEAR),
        )
