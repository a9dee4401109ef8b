"""Statements by which files declare a licence: the label of each and its wording."""

from __future__ import annotations

import re
from pathlib import Path

#: Names whose every mention counts.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Notices that files carry, in part or in whole; a slash sets apart further wordings for the same licence.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache": "licensed under the apache license",
    "gpl/work": "this work is licensed under the gnu general public license version",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc-by/short": "licensed under cc by",
    "cc-by": "this work is licensed under a creative commons attribution license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Words of which a notice must hold one, side by side, whatever else of it is there.
NAMES = {"apache": ["apache"], "gpl": ["general public license"], "mpl": ["mozilla public license"], "cc-by": ["creative commons attribution", "cc by"]}

#: Words that make another licence of the one named, and the one they make.
VARIANTS = {
    "gpl": [("lgpl", {"lesser", "library general"}), ("agpl", {"affero"})],
    "cc-by": [("-nc", {"nc", "noncommercial", "non commercial"}), ("-nd", {"nd", "noderivs", "noderivatives", "no derivs", "no derivatives", "no derivative"}), ("-sa", {"sa", "sharealike", "share alike"})],
}

#: Words that can stand between a notice and its version.
BEFORE_VERSION = {
    *"either inc version v software public license licence international unported generic".split(),
    *(word for _, names in VARIANTS["cc-by"] for name in names for word in name.split()), "works",
}
VERSION = re.compile(r"v?[0-9]")
TELLING = {name.split()[-1] for kinds in VARIANTS.values() for _, names in kinds for name in names}


def license_bodies() -> dict[str, str]:
    """The whole licence texts that come with the library, by label."""
    return {p.name.removesuffix(".txt"): p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def license_label(notice: str, words: list[str], first: int, last: int) -> tuple[str | None, int]:
    """The licence that a notice in ``words`` names, with kind and version, and the last word that tells it.

    None if the name itself is missing.  A notice without a version gets the name alone.
    """
    name = notice.partition("/")[0]
    if name not in NAMES:
        return name, last
    end = last + 1
    while end < len(words) and (words[end] in BEFORE_VERSION or VERSION.fullmatch(words[end])):
        end += 1
    said = f" {' '.join(words[first:end])} "
    plain = said
    for word in ("lesser", "library", "affero", "software"):
        plain = plain.replace(f" {word} ", " ")
    if not any(f" {n} " in plain for n in NAMES[name]):
        return None, last
    kinds = [kind for kind, names in VARIANTS.get(name, []) if any(f" {n} " in said for n in names)]
    label = name + "".join(kinds) if name == "cc-by" else (kinds or [name])[0]
    number = re.search(r" v?([0-9])(?: ([0-9]))?(?= )", said)
    while end - 1 > last and not (VERSION.fullmatch(words[end - 1]) or words[end - 1] in TELLING):
        end -= 1
    return (f"{label}-{number[1]}.{number[2] or 0}" if number else label), end - 1
