"""Pure-Python value parsers for the reference implementations of the jobs."""

import json
import math
import re
from datetime import date

INVALID_JSON = object()


def trim(text):
    return re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text)


def integer(text):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", trim(text))
        and -(2**31) <= int(trim(text)) < 2**31
    ):
        return int(trim(text))
    return None


def number(text):
    if text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text)
    ):
        return float(trim(text)) if math.isfinite(float(trim(text))) else None
    return None


def parse_numeric(text, data_type):
    return integer(text) if data_type == "int" else number(text)


def parse_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def clean_text_cell(text):
    return None if text is None or trim(text) in ("", "-") else trim(text)


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON
