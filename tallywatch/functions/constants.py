"""Helpers for embedding small lists and mappings in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def translate(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(collection_literal(dict(mapping), "map<string, string>"), key)
