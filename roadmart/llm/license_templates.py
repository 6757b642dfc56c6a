"""Notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The standard wording of a license notice and the `key_phrases` required for a match.

    A template without key phrases is a literal phrase that must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Recommended notice wording for common open licenses.
NOTICES = (
    LicenseTemplate(
        "agpl",
        "licensed under the GNU Affero General Public License",
        ("affero general public license",),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("redistribution and use", "binary forms"),
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0",
        ("commons attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC 4.0", ("cc by-nc",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution-noncommercial",),
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND 4.0", ("cc by-nd",)),
    LicenseTemplate("cc-by-sa", "CC BY-SA 4.0", ("cc by-sa",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution-sharealike",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "the GNU General Public License as published by the Free Software Foundation; either version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "the GNU General Public License as published by the Free Software Foundation, either version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("permission to use", "with or without fee"),
    ),
    LicenseTemplate(
        "lgpl",
        "licensed under the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    LicenseTemplate("mit", "under the MIT License", ("mit license",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
