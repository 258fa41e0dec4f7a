"""Notice templates used to train the licence classifier and verify its predictions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Licence grant statements, with a placeholder for the licence name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Published under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "SPDX-License-Identifier: {}",
)

# Common names of the licences in each family.
_LICENCE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPL-3.0",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
}

# Boilerplate passages that identify a licence family without using a grant template.
_LICENCE_PASSAGES = {
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "Released into the public domain.",
        "Dedicated to the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without written permission.",
    ),
}

# Negative examples: licences outside the families above, and sentences that only resemble notices.
_OTHER_LICENCE_NAMES = (
    "the Artistic License, Version 2.0",
    "the Eclipse Public License, v. 2.0",
    "the Open Font License",
    "the Open Government Licence, version 3.0",
    "a commercial license",
    "an international license",
)
_HARD_NEGATIVES = (
    "A driving license is required.",
    "All seats are reserved.",
    "All rights and duties pass to the heir.",
    "The park is open to the general public.",
    "The Apache lived in the south-west.",
    "They studied at MIT.",
    "Er kommt mit.",
    "The GNU project began in 1983.",
    "Creative Commons is a charity.",
    "Admission is free of charge.",
    "The facts are in the public domain.",
)


@dataclass(frozen=True)
class Notices:
    """Notice `templates` by licence family, and negative examples (`decoys`) with no family."""

    templates: Mapping[str, Sequence[str]]
    decoys: Sequence[str]


def build_standard_notices() -> Notices:
    """Build notices for common software and content licences from every template and name pair."""

    def render_grants(names: Sequence[str]) -> list[str]:
        return [
            template.format(name) for name in names for template in _GRANT_TEMPLATES
        ]

    templates = {
        family: [
            *render_grants(_LICENCE_NAMES.get(family, ())),
            *_LICENCE_PASSAGES.get(family, ()),
        ]
        for family in sorted({*_LICENCE_NAMES, *_LICENCE_PASSAGES})
    }
    return Notices(templates, [*render_grants(_OTHER_LICENCE_NAMES), *_HARD_NEGATIVES])
