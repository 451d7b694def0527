"""Usual wordings of licence notices: one-line notices, file headers and full texts.

Full texts lie in the folder ``licenses``, one file per licence.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = Path(__file__).resolve().parent / "licenses"

OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Published under",
    "Under the terms of",
)

NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"),
    "MIT": ("the MIT License", "the MIT Licence", "an MIT License", "MIT License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal", "the Creative Commons Zero"),
}

GNU = {
    "GPL-2.0": ("General", "GPL", "2"),
    "GPL-3.0": ("General", "GPL", "3"),
    "LGPL-2.1": ("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General", "LGPL", "3"),
    "AGPL-3.0": ("Affero General", "AGPL", "3"),
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""


def usual_notices() -> dict[str, list[str]]:
    """The wordings of each licence, by its short name."""
    names = {k: list(v) for k, v in NAMES.items()}
    headers = {"Apache-2.0": [APACHE_HEADER], "MPL-2.0": [MOZILLA_HEADER]}
    for key, (name, short, version) in GNU.items():
        long = f"the GNU {name} Public License"
        names[key] = [f"{long}, version {version}", f"{long} v{version}", f"the GNU {short} version {version}", f"the {short} v{version}", f"the {short}v{version}"]
        if "." not in version:
            names[key].append(f"{long} v{version}.0")
        headers[key] = [
            GNU_HEADER.format(name=name, version=version),
            GNU_HEADER.format(name=name, version=version).replace("either version", "version").split(", or (")[0],
        ]
    for short, long in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            kind = "International" if version == "4.0" else "Unported"
            names[f"CC-{short}-{version}"] = [
                f"CC {short} {version}",
                f"a Creative Commons {long} {version} {kind} License",
                f"the Creative Commons {long} {version} {kind} License",
                f"the Creative Commons {long} License {version}",
            ]
    found = {
        key: [f"{opening} {name}" for opening in OPENINGS for name in own] + [f"SPDX-License-Identifier: {key}"] + headers.get(key, [])
        for key, own in names.items()
    }
    for path in sorted(TEXTS.glob("*.txt")):
        found[path.stem].append(path.read_text())
    # The AGPL is the GPL under another name but for a few paragraphs, less than a match may lack.
    gpl = (TEXTS / "GPL-3.0.txt").read_text()
    for name in ("GNU General Public License", "GNU GENERAL PUBLIC LICENSE"):
        gpl = gpl.replace(name, "GNU Affero General Public License")
    found["AGPL-3.0"].append(gpl)
    return found
