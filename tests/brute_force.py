"""Direct per-account loops that restate the counter rules, for comparison."""

from collections import defaultdict

DAY = 86_400_000


def counter_rows(rows, mode, threshold, window_ms=0, day_start_ms=0):
    """rows: dicts with msg_offset, user_id, event_ms, log_id, raw_log, stamp, hit.

    Returns {msg_offset: (running_count, is_violation, incident_tag)}.
    """
    first_copy = {}
    for r in sorted(rows, key=lambda r: r["msg_offset"]):
        first_copy.setdefault(r["raw_log"], r)
    by_user = defaultdict(list)
    for r in first_copy.values():
        by_user[r["user_id"]].append(r)
    out = {}
    for events in by_user.values():
        events.sort(key=lambda r: (r["event_ms"], r["log_id"], r["raw_log"]))
        counts = []
        for i, r in enumerate(events):
            if not r["hit"]:
                counts.append(0)
                continue
            t = r["event_ms"]
            if mode == "calendar":
                day = (t - day_start_ms) // DAY
                rc = sum(1 for e in events[: i + 1] if e["hit"] and (e["event_ms"] - day_start_ms) // DAY == day)
            elif mode == "trailing":
                rc = sum(1 for e in events[: i + 1] if e["hit"] and e["event_ms"] > t - window_ms)
            else:
                run = 0
                for e in reversed(events[: i + 1]):
                    if not e["hit"]:
                        break
                    run += 1
                trail = sum(1 for e in events[: i + 1] if e["hit"] and e["event_ms"] > t - window_ms)
                rc = min(run, trail)
            counts.append(rc)
        for i, r in enumerate(events):
            if not r["hit"]:
                out[r["msg_offset"]] = (0, 0, "")
                continue
            tag = None
            for j in range(i - 1, -1, -1):
                if mode == "run":
                    if not events[j]["hit"]:
                        tag = events[j]["stamp"]
                        break
                elif counts[j] >= threshold:
                    tag = events[j]["stamp"]
                    break
            if tag is None:
                tag = events[0]["stamp"]
            out[r["msg_offset"]] = (counts[i], int(counts[i] > threshold), tag)
    return out
