"""Wording of common licence notices: standard headers, permission texts and short forms."""

from __future__ import annotations

from itertools import product

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_LATER = "either version {} of the License, or (at your option) any later version."

#: Headers and permission texts.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "bsd-3-clause": "may be used to endorse or promote products derived from this software without specific prior "
                    "written permission",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement",
    "bsd-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "bsl-1.0-permission": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
                          "of the software and accompanying documentation covered by this license (the \"Software\") "
                          "to use, reproduce, display, distribute, execute, and transmit the Software",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc0-1.0-author": "To the extent possible under law, the author has waived all copyright and related or neighboring "
                      "rights to this work.",
    "cc0-1.0-person": "To the extent possible under law, the person who associated CC0 with this work has waived all "
                      "copyright and related or neighboring rights to this work.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software: " + _GNU.format("General Public License"),
    "gpl-2.0-header": f"This program is free software; {_GNU.format('General Public License')}; {_LATER.format(2)}",
    "gpl-2.0-only-header": "This program is free software; " + _GNU.format("General Public License version 2"),
    "gpl-3.0-header": f"This program is free software: {_GNU.format('General Public License')}, {_LATER.format(3)}",
    "lgpl-2.0-header": f"This library is free software; {_GNU.format('Library General Public License')}; {_LATER.format(2)}",
    "lgpl-2.1-header": f"This library is free software; {_GNU.format('Lesser General Public License')}; {_LATER.format(2.1)}",
    "lgpl-3.0-header": f"This program is free software: {_GNU.format('Lesser General Public License')}, {_LATER.format(3)}",
    "agpl-3.0-header": f"This program is free software: {_GNU.format('Affero General Public License')}, {_LATER.format(3)}",
    "gfdl-header": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                   "Documentation License",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                      "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                      "in all copies.",
    "mit": "Released under the MIT License.",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "mpl-1.1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                      "you may not use this file except in compliance with the License.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "unlicense-permission": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
                            "either in source code form or as a compiled binary, for any purpose, commercial or "
                            "non-commercial, and by any means.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software.",
}

#: Licences with versions: their names, and the versions in use.
_VERSIONED = {
    "agpl": (("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    "apache": (("Apache License", "Apache Software License", "Apache Public License", "Apache"), ("1.1", "2.0")),
    "artistic": (("Artistic License",), ("1.0", "2.0")),
    "bsl": (("Boost Software License", "Boost License"), ("1.0",)),
    "epl": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    "eupl": (("European Union Public Licence", "European Union Public License", "EUPL"), ("1.1", "1.2")),
    "gfdl": (("GNU Free Documentation License", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
    "gpl": (("GNU General Public License", "General Public License", "GNU Public License", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    "lgpl": (("GNU Lesser General Public License", "Lesser General Public License", "GNU Library General Public License",
              "GNU LGPL", "LGPL"), ("2.0", "2.1", "3.0")),
    "mpl": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
}
_UNVERSIONED = {
    "0bsd": ("Zero-Clause BSD", "BSD Zero Clause License", "0BSD"),
    "bsd": ("BSD License", "BSD-style license", "BSD licence"),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "BSD-2-Clause"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD-3-Clause"),
    "cc0-1.0": ("CC0", "CC0-1.0", "Creative Commons Zero", "Creative Commons CC0"),
    "isc": ("ISC License", "ISC licence"),
    "mit": ("MIT License", "MIT licence", "MIT/X11 License", "MIT-License", "Expat License"),
    "unlicense": ("Unlicense",),
    "wtfpl": ("WTFPL",),
    "zlib": ("zlib License", "zlib/libpng License"),
}
_CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_LEADS = ("under", "under the", "under a", "under an", "terms of", "terms of the")
#: Short names that, with these words around them, speak of a licence.
_BRIEF = {"mit": "MIT", "bsd": "BSD", "isc": "ISC", "apache-2.0": "Apache 2.0", "apache-2.0/v": "Apache-2.0"}
_BRIEF_FORMS = ("{} licensed", "{}-licensed", "released under {}", "licensed under {}", "distributed under {}", "available under {}",
                "license: {}", "licence: {}")
_IDENTIFIERS = ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "ISC", "MIT", "Unlicense", "WTFPL", "Zlib")


def _titles() -> dict[str, set[str]]:
    """For each licence, the ways in which it is named after words such as "licensed under the"."""
    titles = {licence: {*names} for licence, names in _UNVERSIONED.items()}
    for family, (names, versions) in _VERSIONED.items():
        titles[family] = {name for name in names if name != "Apache"}
        for version in versions:
            own = titles[f"{family}-{version}"] = set()
            for name, number in product(names, {version, version.removesuffix(".0")}):
                own |= {f"{name} {number}", f"{name} v{number}", f"{name} v. {number}", f"{name} version {number}", f"{name}-{number}",
                        f"{name}v{number}", f"version {number} of the {name}"}
    for (kind, name), version in product(_CREATIVE_COMMONS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        spaced = name.replace("-", " ")
        older = name.replace("NoDerivatives", "NoDerivs")
        titles[f"cc-{kind}-{version}"] = {f"CC {kind} {version}", f"CC-{kind} {version}", f"CC-{kind}-{version}", f"CC {kind}-{version}"} | {
            f"Creative Commons {form} {version}" for form in (name, older, spaced, kind)}
    return titles


def _short_forms() -> dict[str, str]:
    forms = [(licence, f"{lead} {title}") for licence, titles in _titles().items() for lead, title in product(_LEADS, sorted(titles))]
    forms += [(licence.split("/")[0], form.format(name)) for (licence, name), form in product(_BRIEF.items(), _BRIEF_FORMS)]
    for family in ("agpl", "gpl", "lgpl"):  # written like this, the name alone means the licence
        for version in _VERSIONED[family][1]:
            forms += [(f"{family}-{version}", f"{family}v{number}{end}") for number, end in
                      product({version, version.removesuffix(".0")}, ("", "-only", "-or-later"))]
    forms += [(name.lower(), f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS]
    for family, (_, versions) in _VERSIONED.items():
        forms += [(f"{family}-{v}", f"SPDX-License-Identifier: {family}-{v}{end}") for v, end in product(versions, ("", "-only", "-or-later"))]
    for kind, version in product(_CREATIVE_COMMONS, ("1.0", "2.0", "2.5", "3.0", "4.0")):
        forms += [(f"cc-{kind}-{version}", f"SPDX-License-Identifier: CC-{kind}-{version}"),
                  (f"cc-{kind}-{version}", f"creativecommons.org/licenses/{kind}/{version}")]
    forms.append(("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0"))
    return {f"{licence}/{form.lower()}": form for licence, form in forms}


#: Short forms, each named by its licence, a slash and the wording; a licence named without its version has none.
SHORT_FORMS = _short_forms()
