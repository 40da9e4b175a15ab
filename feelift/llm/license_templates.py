"""Text templates for licence detection."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from fractions import Fraction

from feelift.llm.text import WORD_PATTERN


@dataclass(frozen=True)
class LicenseTemplate:
    """A template that matches any text block containing at least ``threshold`` of the distinct words in ``text``.

    Word-set overlap is weak evidence for a short name, so ``in_order`` also requires an exact phrase match.
    ``verbatim`` does the same and additionally counts the occurrences. A match is dropped if the document also
    matches one of the more specific labels in ``superseded_by``.
    """

    label: str
    text: str
    threshold: float = 0.8
    verbatim: bool = False
    in_order: bool = False
    superseded_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.words or not 0 < self.threshold <= 1:
            raise ValueError(
                f"template {self.label!r} needs words and a threshold above 0 and at most 1"
            )

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())

    @property
    def required(self) -> int:
        """The minimum number of distinct words a block must share with the template."""
        return math.ceil(Fraction(str(self.threshold)) * len(set(self.words)))

    @property
    def stride(self) -> int:
        """The sliding-window stride: the smallest of 8, 32, 128, ... that is at least the template's word count."""
        stride = 8
        while stride < len(self.words):
            stride *= 4
        return stride


# Short licence names, followed by the opening text of the standard licence notices.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", 1.0, verbatim=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", 1.0, verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0, verbatim=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0, in_order=True
    ),
    LicenseTemplate(
        "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        1.0,
        in_order=True,
    ),
    LicenseTemplate("cc-by-nc-sa", "CC BY-NC-SA", 1.0, in_order=True),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0, in_order=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0, in_order=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0, in_order=True),
    LicenseTemplate("gpl", "GNU General Public License", 1.0, in_order=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0, in_order=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0, in_order=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0, in_order=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
        "the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        superseded_by=("lgpl", "agpl"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        0.9,
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.9,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        1.0,
    ),
)
