"""Plain-Python statements of the per-row rules, for brute-force comparison.

These run row by row on small tables in the tests only; the library computes
the same results with Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import urlsplit
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

SPACES = " \t\n\x0b\x0c\r\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
EPOCH = dt.datetime(1970, 1, 1)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def strict_json(text):
    """(True, value) when ``text`` is exactly one JSON value, else (False, None)."""
    if text is None:
        return False, None
    try:
        value = json.loads(text, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def _refuse(name):
    raise ValueError(name)


def payload(text) -> dict:
    ok, value = strict_json(text)
    return value if ok and isinstance(value, dict) else {}


def jtext(value):
    """Field text: strings as is, numbers and booleans as JSON text, NULL for null."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False, sort_keys=True)
    return json.dumps(value)


def js_trim(text: str) -> str:
    return text.strip(SPACES)


def blank_none(text):
    if text is None:
        return None
    t = js_trim(text)
    return t or None


def resolve_org(org, data: dict):
    for candidate in (org, jtext(data.get("org")), jtext(data.get("Organization"))):
        if candidate is not None and js_trim(candidate) != "":
            return js_trim(candidate)
    up = data.get("url_params")
    if isinstance(up, dict):
        for key in ("Organization", "ORG", "organization"):
            if up.get(key) is not None:
                t = js_trim(jtext(up[key]))
                return t or None
    return None


def url_label(url):
    if not isinstance(url, str):
        return None
    parts = urlsplit(url.strip())
    if not parts.scheme or not parts.netloc:
        return None
    host = (parts.hostname or "").lower()
    host = re.sub(r"^www\.", "", host)
    for suffix in (".vercel.app", ".netlify.app", ".github.io"):
        if host.endswith(suffix):
            host = host[: -len(suffix)]
    if not host:
        return None
    words = [w for w in re.split(r"[-_]+", host) if w]
    if not words:
        return None
    if len(words) == 2 and words[1].lower() == "wm":
        words = words[:1]
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


def title(name: str) -> str:
    spaced = name.replace("_", " ")
    return re.sub(r"(?<![A-Za-z0-9])[a-z]", lambda m: m.group(0).upper(), spaced)


def context(org, clicked) -> str:
    parts = [p for p in (org, clicked) if p]
    return " · ".join(parts) if parts else "N/A"


def local(ts: dt.datetime, zone: str) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\u00a0", "&nbsp;")


def iso_instant(text: str):
    """ISO 8601 text with a full date first; offsets applied, zone-less UTC, cut to ms."""
    if not re.match(r"^\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00") if text.endswith("Z") else text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value.replace(microsecond=value.microsecond // 1000 * 1000)


def live_time(value, received_at):
    received_at = received_at.replace(microsecond=received_at.microsecond // 1000 * 1000)
    if isinstance(value, bool) or value is None:
        return received_at
    if isinstance(value, (int, float)):
        if value == 0 or abs(value) > 8.64e15:
            return received_at
        return EPOCH + dt.timedelta(milliseconds=int(value))
    if isinstance(value, str) and value:
        return iso_instant(value) or received_at
    return received_at


def classify_body(body):
    """(reason, fields) for a live body by the ingest rules."""
    if body is None:
        return "not_object", None
    ok, value = strict_json(body)
    if not ok:
        return "invalid_json", None
    if not isinstance(value, (dict, list)):
        return "not_object", None
    d = value if isinstance(value, dict) else {}
    app = jtext(d.get("app_name"))
    name = jtext(d.get("event_name"))
    org = jtext(d.get("org"))
    app = "unknown" if app is None else app
    name = "unknown" if name is None else name
    if len(app) > 255 or len(name) > 255 or (org is not None and len(org) > 255):
        return "too_long", None
    return None, {"app_name": app, "event_name": name, "org": org, "doc": value, "ts": d.get("timestamp")}


def logger_time(text):
    cleaned = text.replace("Z", "").split(".")[0].replace("T", " ")
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", cleaned):
        return None
    try:
        return dt.datetime.strptime(cleaned, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def whole_seconds(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)
