"""Plain-Python decoding of feed messages, used as an independent check of the
Spark decoders. It mirrors the decoding rules one message at a time."""

from __future__ import annotations

import datetime as dt
import json
import re

_DIGITS = re.compile(r"-?[0-9]+")
_EPOCH_END = 253402300800
_UTC = dt.timezone.utc


def text_of(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse_object(value: bytes | None) -> dict | None:
    text = text_of(value)
    if text is None or text.startswith("﻿"):
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_string(x):
    return x if isinstance(x, str) else None


def as_long(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        value = x
    elif isinstance(x, str) and _DIGITS.fullmatch(x):
        value = int(x)
    else:
        return None
    return value if -(2**63) <= value < 2**63 else None


def as_int(x):
    value = as_long(x)
    return value if value is not None and -(2**31) <= value < 2**31 else None


def object_or_first(x):
    if isinstance(x, dict):
        return x
    if isinstance(x, list) and x and isinstance(x[0], dict):
        return x[0]
    return None


def string_or_array(x):
    if isinstance(x, list):
        return [e if isinstance(e, str) or e is None else json.dumps(e) for e in x]
    if isinstance(x, str):
        return [x]
    return []


def person_time(p):
    if p is None:
        return None
    secs = as_long(p.get("time_sec"))
    if secs is not None and 0 <= secs < _EPOCH_END:
        return dt.datetime.fromtimestamp(secs, _UTC)
    date = as_string(p.get("date"))
    if date is None:
        return None
    date = re.sub(" UTC$", "", date)
    try:
        return dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_UTC)
    except ValueError:
        return None


def decode_commit(partition, offset, value):
    doc = parse_object(value)
    if doc is None:
        return dict(msg_partition=partition, msg_offset=offset, corrupt=True)
    author = object_or_first(doc.get("author"))
    committer = object_or_first(doc.get("committer")) or object_or_first(doc.get("commiter"))
    names = string_or_array(doc.get("repo_name"))
    return dict(
        msg_partition=partition,
        msg_offset=offset,
        commit=as_string(doc.get("commit")),
        tree=as_string(doc.get("tree")),
        parents=string_or_array(doc.get("parent")),
        repo_name=names[0] if names else None,
        repo_names=names,
        author_name=as_string(author.get("name")) if author else None,
        author_email=as_string(author.get("email")) if author else None,
        committer_name=as_string(committer.get("name")) if committer else None,
        commit_ts=person_time(author),
        tz_offset=as_int(author.get("tz_offset")) if author else None,
        subject=as_string(doc.get("subject")),
        message=as_string(doc.get("message")),
        corrupt=False,
    )


def decode_content(partition, offset, value):
    doc = parse_object(value)
    if doc is None:
        return dict(msg_partition=partition, msg_offset=offset, corrupt=True)
    binary = doc.get("binary")
    return dict(
        msg_partition=partition,
        msg_offset=offset,
        id=as_string(doc.get("id")),
        repo_name=as_string(doc.get("sample_repo_name")),
        ref=as_string(doc.get("sample_ref")),
        path=as_string(doc.get("sample_path")),
        mode=as_int(doc.get("sample_mode")),
        symlink_target=as_string(doc.get("sample_symlink_target")),
        content=as_string(doc.get("content")),
        binary=binary if isinstance(binary, bool) else None,
        size=as_long(doc.get("size")),
        copies=as_long(doc.get("copies")),
        corrupt=False,
    )


def decode_language(partition, offset, value):
    doc = parse_object(value)
    if doc is None:
        return dict(msg_partition=partition, msg_offset=offset, corrupt=True)
    entries = doc.get("language")
    language = None
    if isinstance(entries, list):
        language = [
            (as_string(e.get("name")), as_long(e.get("bytes"))) if isinstance(e, dict) else (None, None)
            for e in entries
        ]
    return dict(
        msg_partition=partition,
        msg_offset=offset,
        repo_name=as_string(doc.get("repo_name")),
        language=language,
        corrupt=False,
    )
