"""License detection templates: short licenses and notices, titles of long licenses, and one-line statements."""

from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license, which is identified by its SPDX id where one exists."""

    license: str
    kind: str
    text: str


# Aliases used for each license in statements such as "released under the ...".
_LICENSE_ALIASES = {
    "AGPL-3.0": (
        "GNU Affero General Public License version 3",
        "GNU Affero General Public License v3",
        "AGPLv3",
    ),
    "Apache-2.0": (
        "Apache License Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSL-1.0": ("Boost Software License Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3",),
    "GPL-2.0": (
        "GNU General Public License version 2",
        "GNU General Public License v2",
        "GPLv2",
    ),
    "GPL-3.0": (
        "GNU General Public License version 3",
        "GNU General Public License v3",
        "GPLv3",
    ),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
_MENTION_PREFIXES = (
    "available under",
    "licensed under",
    "released under",
    "under a",
    "under the",
    "under the terms of the",
)

# The opening words of each long license's full text.
_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-1.0": "The Artistic License. Preamble. The intent of this document",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "EPL-2.0": "Eclipse Public License - v 2.0. The accompanying program",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License, Version 1.1. 1. Definitions",
    "MPL-2.0": "Mozilla Public License, Version 2.0. 1. Definitions",
}

# Creative Commons conditions keyed by abbreviation, and the versions in use.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# The GNU licenses share one notice, apart from their name and version.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more
details."""


def read_templates(directory: Traversable) -> list[Template]:
    """Read a template from each ``<license>.txt`` in a directory, such as the full texts of the SPDX license list."""
    return sorted(
        Template(
            file.name.removesuffix(".txt"), "wording", file.read_text(encoding="utf-8")
        )
        for file in directory.iterdir()
        if file.name.endswith(".txt")
    )


def load_standard_templates() -> list[Template]:
    aliases = _LICENSE_ALIASES | {
        f"CC-{abbreviation}-{version}": (
            f"CC {abbreviation} {version}",
            f"Creative Commons {full_name} {version}",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    }
    return [
        *read_templates(files(__package__) / "templates"),
        *(
            Template(license, "wording", _GNU_NOTICE.format(*fields))
            for license, fields in _GNU_LICENSES.items()
        ),
        *(Template(license, "title", title) for license, title in _TITLES.items()),
        *(
            Template(license, "tag", f"SPDX-License-Identifier: {license}")
            for license in aliases
        ),
        *(
            Template(license, "statement", f"{prefix} {alias}")
            for license in aliases
            for alias in aliases[license]
            for prefix in _MENTION_PREFIXES
        ),
        Template("all-rights-reserved", "statement", "All rights reserved"),
    ]
