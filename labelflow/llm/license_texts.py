"""Templates of common licenses: the statements that name them, and the full texts in the folder ``licenses``.

Names are SPDX identifiers; a family without a version, such as ``GPL``, stands for statements that give none.
"""

from __future__ import annotations

from pathlib import Path

LEADS = ("licensed under", "released under", "distributed under", "available under", "under the terms of")

NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-2-Clause", "the Simplified BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "the New BSD License"),
    ("Apache", "the Apache License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("MPL", "the Mozilla Public License"),
    ("EPL", "the Eclipse Public License"),
    ("CC0-1.0", "the CC0 1.0 Universal"),
]
for _id, _name, _versions in [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
]:
    NAMES += [(_id, f"the {_name}")] if _id.endswith("GPL") else []
    NAMES += [(f"{_id}-{v}" if "." in v else f"{_id}-{v}.0", f"the {_name}{form}{v}")
              for v in _versions for form in (", version ", " v", ", v. ")]
for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                   ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version in ("3.0", "4.0"):
        NAMES += [(f"CC-{_id}-{_version}", f"CC {_id} {_version}"), (f"CC-{_id}-{_version}", f"a Creative Commons {_name} {_version}")]

#: What the Free Software Foundation asks authors to put at the head of each file.
GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
HEADERS = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]


def license_templates() -> list[tuple[str, str]]:
    """All templates as (license, text)."""
    notices = [(license, f"{lead} {name}") for license, name in NAMES for lead in LEADS]
    headers = [(license, GNU_HEADER.format(kind, version)) for license, kind, version in HEADERS]
    texts = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return notices + headers + [(p.stem, p.read_text(encoding="utf-8")) for p in texts]
