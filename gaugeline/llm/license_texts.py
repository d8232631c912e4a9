"""Training data for the license classifier: public license names, standard notices and negative examples."""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN_FAMILY = "unknown"

# Common names and identifiers for each license family.
LICENSE_NAMES = {
    "mit": ("MIT License", "MIT-style license", "Expat License"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-style license",
    ),
    "gpl": (
        *("GNU General Public License", "GNU General Public License, version 2"),
        *("GNU GPL", "GPL-3.0", "GPLv2", "GPLv3"),
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "agpl": (
        "GNU Affero General Public License",
        "Affero GPL",
        "AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "mpl": (
        "Mozilla Public License",
        "Mozilla Public License, version 2.0",
        "MPL-2.0",
        "MPL 1.1",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC-BY",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "CC-BY-SA",
        "Creative Commons Attribution-ShareAlike",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC-BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Attribution-NoDerivs",
    ),
    "cc-by-nc": (
        *("CC BY-NC 4.0", "CC-BY-NC", "CC BY-NC-SA 3.0", "CC BY-NC-ND"),
        "Creative Commons Attribution-NonCommercial",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal",
        "Unlicense",
        "Public Domain Dedication",
    ),
    "proprietary": (),
}

# Standard notices and opening sentences of each family.
LICENSE_NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "To view a copy of this license, visit creativecommons.org/licenses/by/4.0/",
    ),
    "cc-by-sa": (
        "To view a copy of this license, visit creativecommons.org/licenses/by-sa/4.0/",
    ),
    "cc-by-nd": (
        "To view a copy of this license, visit creativecommons.org/licenses/by-nd/4.0/",
    ),
    "cc-by-nc": (
        "To view a copy of this license, visit creativecommons.org/licenses/by-nc/4.0/",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}

# License grant statements, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under a {}.",
    "This project is released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "You may copy and share this article under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Licenses outside the families above, so the classifier learns that grant wording alone does not imply a family.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License, version 2.0",
    "European Union Public License",
    "GNU Free Documentation License",
    "Boost Software License, Version 1.0",
    "Artistic License 2.0",
    "SIL Open Font License, Version 1.1",
    "Open Government License 3.0",
    "terms of your subscription",
)

# Hard negatives: synthetic everyday sentences that share vocabulary with license texts.
NON_LICENSE_SENTENCES = (
    "She studied software design at MIT and stayed to work there.",
    "The Apache server writes one log file for each domain.",
    "The library is open to the general public, free of charge.",
    "You may not drive without a license, and you must carry a copy of it.",
    "He is licensed under state law to practise as a pharmacist.",
    "All seats are reserved for members of the foundation.",
    "All people have the same rights, without restriction of any kind.",
    "Version 2.0 was released in May, and version 3 will follow.",
    "The prisoner was released under strict conditions.",
    "A gnu can be found near the lesser lakes in the dry season.",
    "Please cc me by Friday when you share the source of this article.",
    "The Commons met to discuss creative work and its attribution.",
    "Permission was granted to use the hall, subject to the following terms.",
    "This program runs on BSD and on other systems with no modification.",
    "Smoking is strictly prohibited in any part of this building.",
    "The report was published by an international group and distributed to the public.",
    "Send the written form and two copies of the documentation to the person named above.",
    "The talks were confidential, and no notice of them was given.",
    "Prices rose by 4.0 percent, and additional charges may apply.",
    "The binary code is included in the list of files that you can view or modify.",
    "Copyright law is the subject of her next publication.",
    "The park is dedicated to the memory of its founder.",
    "Alle Plätze sind frei, und die Rechte der Gäste bleiben.",
    "Sie kam mit ihrer Schwester und mit zwei Koffern.",
    "Tous les droits de la défense sont respectés.",
    "Todos los asientos están reservados para los socios.",
)


class Example(NamedTuple):
    """A labeled paragraph. Variants of the same text share an ``origin``, the group key for the holdout split."""

    text: str
    family: str
    origin: str


def templates() -> Iterator[tuple[str, str]]:
    """Yield a ``(family, text)`` pair for each license name and notice used to confirm predictions."""
    return (
        (family, text)
        for family in LICENSE_NAMES
        for text in (*LICENSE_NAMES[family], *LICENSE_NOTICES[family])
    )


def generate_builtin_examples(
    per_family: int = 200, seed: int = 0
) -> Iterator[Example]:
    """Yield grants and notices with optional filler sentences. ``unknown`` gets four times ``per_family`` examples."""
    rng = random.Random(seed)

    def add_filler(base_text: str) -> str:
        sentences = [
            base_text,
            *rng.sample(NON_LICENSE_SENTENCES, rng.choice((0, 0, 1, 2, 4))),
        ]
        return " ".join(rng.sample(sentences, len(sentences)))

    for family, names in {**LICENSE_NAMES, UNKNOWN_FAMILY: OTHER_LICENSE_NAMES}.items():
        grants = [
            template.format(name) for template in GRANT_TEMPLATES for name in names
        ]
        for _ in range(per_family * (4 if family == UNKNOWN_FAMILY else 1)):
            if grants and rng.random() < 0.7:
                grant = rng.choice(grants)
                yield Example(add_filler(grant), family, grant)
            else:
                # Families have too few notices to hold any out, so use the full paragraph as the origin.
                text = add_filler(
                    rng.choice(LICENSE_NOTICES.get(family, NON_LICENSE_SENTENCES))
                )
                yield Example(text, family, text)
