"""Text templates for detecting common licenses, keyed by SPDX identifier.

Each entry lists the license's short notices and standard grant paragraphs. To detect more licenses,
pass custom templates to ``scan_licenses``, such as the texts from the SPDX license list.
"""

_NOTICE_PREFIXES = (
    "Licensed under the",
    "This work is licensed under the",
    "Released under the",
)


def _build_notices(identifier: str, *names: str) -> list[str]:
    """Build the one-line notice variants for a license."""
    prefixed_notices = [
        f"{prefix} {name}" for prefix in _NOTICE_PREFIXES for name in names
    ]
    return [
        f"SPDX-License-Identifier: {identifier}",
        f"License: {identifier}",
        *names,
        *prefixed_notices,
    ]


def _build_gnu_templates(identifier: str, title: str, version: str) -> list[str]:
    return [
        *_build_notices(identifier, f"GNU {title} License, version {version}"),
        f"""This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU {title} License as published by the Free Software Foundation, either version {version}
        of the License, or (at your option) any later version.""",
    ]


def _build_gfdl_templates(version: str) -> list[str]:
    return [
        *_build_notices(
            f"GFDL-{version}", f"GNU Free Documentation License, Version {version}"
        ),
        f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
        Free Documentation License, Version {version} or any later version published by the Free Software
        Foundation""",
    ]


def _build_creative_commons_templates(terms: str, title: str) -> list[str]:
    return _build_notices(
        f"CC-{terms}-4.0",
        f"CC {terms} 4.0",
        f"Creative Commons {title} 4.0 International License",
    )


_BSD_2_CLAUSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

TEMPLATES = {
    "MIT": [
        *_build_notices("MIT", "MIT License"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:""",
    ],
    "Apache-2.0": [
        *_build_notices(
            "Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0"
        ),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [
        *_build_notices("BSD-2-Clause", "BSD 2-Clause License"),
        _BSD_2_CLAUSE_TEXT,
    ],
    "BSD-3-Clause": [
        *_build_notices("BSD-3-Clause", "BSD 3-Clause License"),
        f"""{_BSD_2_CLAUSE_TEXT} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ],
    "ISC": [
        *_build_notices("ISC", "ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "MPL-1.1": [
        *_build_notices("MPL-1.1", "Mozilla Public License, Version 1.1"),
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
        you may not use this file except in compliance with the License. You may obtain a copy of the
        License at""",
    ],
    "MPL-2.0": [
        *_build_notices("MPL-2.0", "Mozilla Public License, Version 2.0"),
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    ],
    "GPL-1.0": _build_gnu_templates("GPL-1.0", "General Public", "1"),
    "GPL-2.0": _build_gnu_templates("GPL-2.0", "General Public", "2"),
    "GPL-3.0": _build_gnu_templates("GPL-3.0", "General Public", "3"),
    "LGPL-2.0": _build_gnu_templates("LGPL-2.0", "Library General Public", "2"),
    "LGPL-2.1": _build_gnu_templates("LGPL-2.1", "Lesser General Public", "2.1"),
    "LGPL-3.0": _build_gnu_templates("LGPL-3.0", "Lesser General Public", "3"),
    "AGPL-3.0": _build_gnu_templates("AGPL-3.0", "Affero General Public", "3"),
    "GFDL-1.2": _build_gfdl_templates("1.2"),
    "GFDL-1.3": _build_gfdl_templates("1.3"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _build_notices("CC0-1.0", "CC0 1.0 Universal"),
    "Unlicense": [
        *_build_notices("Unlicense", "Unlicense"),
        "This is free and unencumbered software released into the public domain.",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
