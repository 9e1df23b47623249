"""Test cases shared by the batch and streaming implementations of the login and order rules.

In event scripts, F is a failure, S a success, C a creation, P a payment and X a cancellation; numbers are seconds.
"""

from __future__ import annotations

from collections.abc import Iterable

from tests.support import at, parse_event_script

# Maps each event script to its expected alert start times.
BURST_CASES = {
    "F0": [],
    "F0 F2": [0],
    "F0 F2.001": [],
    "F0 F0": [0],
    "F0 S0.5 F1": [0],
    "F0 F1.5 F3 F4": [0],
    "F0 F1.5 F3 F3.5": [0, 3],
    "F0 F1 F10 F11": [0, 10],
    "F59 F60.5 F62 F63": [59],
}
SEQUENCE_CASES = {
    "F0 F1": [],
    "F0 F1 F1.999": [0],
    "F0 F1 F2": [],
    "F0 S0.2 F0.5 F1": [],
    "F0 F0.2 S0.5 F1": [0],
    "F0 F0.2 F0.4 F0.6": [0, 0.2],
    "F0 F0 F0": [0],
    "F59.5 S60 F60.5 F61": [],
    "F59.5 F60 F61": [59.5],
}

# Maps each event script to the expected payment time of each create event (None if it times out).
ORDER_CASES = {
    "C0 P899": [899],
    "C0 P900": [None],
    "C0": [None],
    "P0": [],
    "P0 C1": [None],
    "P0 C0": [None],
    "C0 P0": [0],
    "C0 P1 P2": [1],
    "C0 X1 P2": [2],
    "C0 C500 P1000": [None, 1000],
    "C0 C1 P2": [2, 2],
}


def login_records(scripts: Iterable[str]) -> list[dict]:
    """Build login event records, with one user per script."""
    events = [
        (user_id, *event)
        for user_id, script in enumerate(scripts)
        for event in parse_event_script(script)
    ]
    return [
        {
            "event_id": event_id,
            "user_id": user_id,
            "ip": None,
            "event_type": event_type,
            "event_time": time_ms,
            "arrived_at": None,
        }
        for event_id, (user_id, event_type, time_ms) in enumerate(events)
    ]


def order_records(scripts: Iterable[str]) -> list[dict]:
    """Build order event records, with one order per script."""
    events = [
        (order_id, *event)
        for order_id, script in enumerate(scripts)
        for event in parse_event_script(script)
    ]
    return [
        {
            "event_id": event_id,
            "order_id": order_id,
            "event_type": event_type,
            "event_time": time_ms // 1000,
            "arrived_at": None,
        }
        for event_id, (order_id, event_type, time_ms) in enumerate(events)
    ]


def expected_times(cases: dict[str, list]) -> list[tuple]:
    """Return the expected results of the cases as (key, timestamp) rows."""
    return [
        (key, None if time is None else at(time))
        for key, times in enumerate(cases.values())
        for time in times
    ]
