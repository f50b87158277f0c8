"""Generate feed predictions for a synthetic railway with a known timetable."""

from collections.abc import Callable, Iterable, Sequence

from tests.support import make_prediction

RUN_SECONDS = 150
PREDICTION_HORIZON_SECONDS = 1800


def line_predictions(
    line: str,
    stops: Sequence[str],
    poll_times: Iterable[int],
    direction: str = "outbound",
    headway: int = 300,
    clock: Callable[[int], int] = lambda poll_time: poll_time,
) -> list[dict]:
    """Build predictions for trains that leave the first stop every ``headway`` seconds.

    ``clock`` maps each poll time to the timetable time that the trains have reached.
    """
    rows = []
    for poll_time in poll_times:
        now = clock(poll_time)
        first_train_index = (now - RUN_SECONDS * len(stops)) // headway
        for train_index in range(
            first_train_index, (now + PREDICTION_HORIZON_SECONDS) // headway + 1
        ):
            vehicle_id = f"{direction} {train_index}"
            vehicle_fields = {"vehicle_id": vehicle_id, "direction": direction}
            for stop_index, stop in enumerate(stops):
                wait = train_index * headway + stop_index * RUN_SECONDS - now
                if 0 <= wait <= PREDICTION_HORIZON_SECONDS:
                    rows.append(
                        make_prediction(
                            vehicle_id, line, stop, wait, poll_time, **vehicle_fields
                        )
                    )
    return rows
