"""Default templates for license detection. Licenses are named by their SPDX identifiers."""

from collections.abc import Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple

# Template kinds, from strongest to weakest evidence: the full license text, a statement that applies the license to
# the document, and a mention of its name.
KINDS = TEXT, STATEMENT, MENTION = "text", "statement", "mention"


class Template(NamedTuple):
    """A text pattern that identifies a license.

    Braces mark required phrases, which distinguish it from similar licenses and must match contiguously.
    """

    license: str
    family: str
    text: str
    kind: str = STATEMENT


# License family by identifier prefix.
FAMILIES = {
    **dict.fromkeys(("Apache", "Artistic", "BSD", "ISC", "MIT"), "permissive"),
    **dict.fromkeys(("AGPL", "GFDL", "GPL", "LGPL", "MPL"), "copyleft"),
    **dict.fromkeys(("CC0", "Unlicense"), "public-domain"),
}
# Standard notices recommended by the license stewards.
_LICENSE_NOTICES = {
    "Apache-2.0": """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and {unencumbered} software released into the {public domain}.",
}
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {%s} as
published by the Free Software Foundation, either {version %s} of the License, or (at your option) any {later}
version."""

# Common license names.
_LICENSE_NAMES = {
    "MIT": "{MIT License}",
    "ISC": "{ISC License}",
    "BSD-2-Clause": "{BSD 2-Clause} License",
    "BSD-3-Clause": "{BSD 3-Clause} License",
    "Apache-2.0": "{Apache License}, Version {2.0}",
    "MPL-1.1": "{Mozilla Public License}, Version {1.1}",
    "MPL-2.0": "{Mozilla Public License}, Version {2.0}",
    "CC0-1.0": "{CC0 1.0}",
    "GFDL-1.2": "{GNU Free Documentation License}, Version {1.2}",
    "GFDL-1.3": "{GNU Free Documentation License}, Version {1.3}",
}
# Identifier, name and version of the GNU software licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Abbreviation, name and family of the Creative Commons licenses, and their versions.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-SA", "Attribution-Share Alike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
# Prefixes that turn a license name into a statement.
_CUE_PHRASES = ("{under}", "{under the}", "{under a}", "{under the terms of the}")


def read_license_texts(
    folder: Traversable, families: Mapping[str, str] = FAMILIES
) -> list[Template]:
    """Load a template from each `<identifier>.txt` in a local folder, such as the SPDX license list's `text` folder."""
    texts = {
        file.name[:-4]: file.read_text("utf-8")
        for file in folder.iterdir()
        if file.name.endswith(".txt")
    }
    sanitized = {
        name: text.replace("{", "(").replace("}", ")")
        for name, text in sorted(texts.items())
    }
    return [
        Template(name, families.get(name.partition("-")[0], "other"), text, TEXT)
        for name, text in sanitized.items()
    ]


def default_templates() -> list[Template]:
    """Return templates for the full texts, notices, statements, SPDX tags and names of the most common licenses."""
    names, notices = list(_LICENSE_NAMES.items()), dict(_LICENSE_NOTICES)
    for identifier, name, version in _GNU_LICENSES:
        names.append((identifier, f"{{{name}}}, version {{{version}}}"))
        notices[f"{identifier}-or-later"] = _GNU_NOTICE % (name, version)
    families = {
        identifier: FAMILIES[identifier.partition("-")[0]]
        for identifier in (*dict(names), *notices)
    }
    for terms, name, family in _CC_LICENSES:
        for version in _CC_VERSIONS:
            families[identifier := f"CC-{terms}-{version}"] = family
            names += [
                (identifier, f"{{{alias} {version}}}")
                for alias in (f"CC {terms}", f"Creative Commons {name}")
            ]
    names = list(dict.fromkeys(names))
    statements = [
        *notices.items(),
        *(
            (identifier, f"{cue} {name}")
            for identifier, name in names
            for cue in _CUE_PHRASES
        ),
        *(
            (identifier, f"{{SPDX-License-Identifier: {identifier}}}")
            for identifier in families
        ),
    ]
    return [
        *read_license_texts(files(__package__) / "license_texts"),
        *(
            Template(identifier, families[identifier], text)
            for identifier, text in statements
        ),
        Template(
            "LicenseRef-All-Rights-Reserved", "proprietary", "{All rights reserved}"
        ),
        *(
            Template(identifier, families[identifier], name, MENTION)
            for identifier, name in names
        ),
    ]
