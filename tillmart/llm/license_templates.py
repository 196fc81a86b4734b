"""License notice templates, labelled with the license's SPDX identifier where one exists."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Creative Commons licenses are generated for every combination of terms and version.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_TITLES = {
    **{
        (code, "3.0"): f"{terms.replace('Derivatives', 'Derivs')} 3.0 Unported"
        for code, terms in _CC_TERMS.items()
    },
    **{
        (code, "4.0"): f"{terms} 4.0 International" for code, terms in _CC_TERMS.items()
    },
}

# Common names for each license in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    **{
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"a Creative Commons {title} License",
        ]
        for (code, version), title in _CC_TITLES.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
}

_GNU_HEADER = "GNU {} Public License as published by the Free Software Foundation, either version {} of the License"

# Standard headers and grant clauses, quoted from the license texts.
_PASSAGES = [
    LicenseTemplate("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    LicenseTemplate("All-rights-reserved", "All rights reserved."),
    LicenseTemplate(
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("GPL-2.0", _GNU_HEADER.format("General", 2)),
    LicenseTemplate("GPL-3.0", _GNU_HEADER.format("General", 3)),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice",
    ),
    LicenseTemplate("LGPL-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
    LicenseTemplate("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

# The verb in a one-line notice varies ("licensed", "released", "distributed"), so its template starts at "under".
TEMPLATES = (
    *(
        LicenseTemplate(license, f"under {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}")
        for license in _LICENSE_NAMES
    ),
    *_PASSAGES,
)
