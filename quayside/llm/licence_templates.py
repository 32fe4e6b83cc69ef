"""Names and standard notices used to detect public licences."""

from typing import NamedTuple


class Licence(NamedTuple):
    """A licence's ``identifier`` (SPDX where available), ``family``, common ``names`` and standard ``notices``."""

    identifier: str
    family: str
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_licences(family: str, title: str, *versions: str) -> list[Licence]:
    grant = f"free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
    notice = f"{grant} as published by the Free Software Foundation"
    return [
        Licence(family, family, (f"GNU {title}", f"GNU {family}"), (notice,)),
        *(
            Licence(
                f"{family}-{float(version)}",
                family,
                (
                    f"GNU {title}, version {version}",
                    f"GNU {title} v{version}",
                    f"{family}v{version}",
                    f"{family} {version}",
                ),
                (f"{notice}, either version {version} of the License",),
            )
            for version in versions
        ),
    ]


def _build_creative_commons_licences(terms: str, title: str) -> list[Licence]:
    family = f"CC-{terms}"
    names = (f"CC {terms}", f"Creative Commons {title}")
    versions = [
        Licence(f"{family}-{n}.0", family, tuple(f"{name} {n}.0" for name in names))
        for n in (2, 3, 4)
    ]
    return [Licence(family, family, names), *versions]


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)

LICENCES = (
    Licence(
        "MIT",
        "MIT",
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
        ),
    ),
    Licence("Apache", "Apache", ("Apache License", "Apache Software License")),
    Licence(
        "Apache-2.0",
        "Apache",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    Licence("BSD", "BSD", ("BSD License", "BSD-style license"), (_BSD_GRANT,)),
    Licence(
        "BSD-2-Clause",
        "BSD",
        ("BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    ),
    Licence(
        "BSD-3-Clause",
        "BSD",
        ("BSD 3-Clause", "3-Clause BSD License", "New BSD License"),
    ),
    Licence(
        "ISC",
        "ISC",
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    Licence("MPL", "MPL", ("Mozilla Public License",)),
    Licence(
        "MPL-2.0",
        "MPL",
        ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    *_build_gnu_licences("GPL", "General Public License", "2", "3"),
    *_build_gnu_licences("LGPL", "Lesser General Public License", "2.1", "3"),
    *_build_gnu_licences("AGPL", "Affero General Public License", "3"),
    *_build_creative_commons_licences("BY", "Attribution"),
    *_build_creative_commons_licences("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_licences("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_licences("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_licences(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_licences(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    Licence(
        "CC0-1.0",
        "public-domain",
        ("CC0 1.0", "Creative Commons Zero", "CC0 Public Domain Dedication"),
    ),
    Licence(
        "Unlicense",
        "public-domain",
        ("The Unlicense",),
        ("This is free and unencumbered software released into the public domain",),
    ),
    Licence(
        "all-rights-reserved",
        "proprietary",
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
    ),
)

# Templates for sentences that declare a licence by name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}. See the file LICENSE for details.",
    "Text is available under a {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
)

# Sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "The driving license is issued under the terms of the road traffic act.",
    "This work is licensed to the general public by the city library.",
    "Version 2.0 of the software was released under a new name.",
    "They studied at MIT and later joined the Apache Software Foundation.",
    "All seats are reserved, and the rights of all members are equal.",
    "Permission to use the hall is granted free of charge.",
    "The GNU compiler, version 3, runs on BSD and in Mozilla builds.",
    "Please cc the creative team by 4.0 hours before the House of Commons meets.",
    "The attribution of the painting is subject to the following conditions.",
    "You may obtain a copy of the form and the associated documentation at the public office.",
    "Licensed under the terms of a separate agreement. See the file LICENSE for details.",
    "The domain is free, and any person can modify the source code.",
)
