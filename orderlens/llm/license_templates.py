"""Standard licence notice templates by family, and negative examples that look similar but grant no known licence."""


def _gnu_names(variant: str, abbreviation: str, *versions: str) -> tuple[str, ...]:
    name = f"GNU {variant}General Public License"
    formats = (f"{name}, version {{}}", f"{name} v{{}}", f"{abbreviation}v{{}}")
    versioned_names = [fmt.format(version) for fmt in formats for version in versions]
    return (
        name,
        f"GNU {abbreviation}",
        *versioned_names,
        *(f"{abbreviation}-{float(version)}" for version in versions),
    )


def _creative_commons_names(suffix: str, id_suffix: str) -> tuple[str, ...]:
    name = f"Creative Commons Attribution{suffix}"
    return (
        f"{name} 4.0 International License",
        f"{name} License",
        f"CC BY{id_suffix} 4.0",
        f"CC-BY{id_suffix}-3.0",
    )


# Names and identifiers used to refer to each licence family.
LICENSE_NAMES = {
    "mit": ("MIT License", "MIT"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ),
    "isc": ("ISC License", "ISC"),
    "gpl": _gnu_names("", "GPL", "2", "3"),
    "lgpl": (
        *_gnu_names("Lesser ", "LGPL", "2.1", "3"),
        "GNU Library General Public License",
    ),
    "agpl": _gnu_names("Affero ", "AGPL", "3"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "cc-by": _creative_commons_names("", ""),
    "cc-by-sa": _creative_commons_names("-ShareAlike", "-SA"),
    "cc-by-nd": _creative_commons_names("-NoDerivatives", "-ND"),
    "cc-by-nc": (
        *_creative_commons_names("-NonCommercial", "-NC"),
        *_creative_commons_names("-NonCommercial-ShareAlike", "-NC-SA"),
        *_creative_commons_names("-NonCommercial-NoDerivatives", "-NC-ND"),
    ),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ),
}

# Common formats for notices that cite a licence by name.
NOTICE_FORMATS = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    " as published by the Free Software Foundation"
)

# Distinctive excerpts from each family's licence text or standard header.
LICENSE_EXCERPTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    "gpl": (
        _GNU_NOTICE.format(""),
        "You should have received a copy of the GNU General Public License",
    ),
    "lgpl": (
        _GNU_NOTICE.format("Lesser "),
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "agpl": (
        _GNU_NOTICE.format("Affero "),
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "All rights reserved worldwide.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
}

# Licences outside the known families. Used as negatives so the classifier cannot rely on the notice format alone.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License 2.0",
    "Artistic License",
    "Boost Software License, Version 1.0",
    "Open Government Licence v3.0",
    "European Union Public Licence",
    "Open Font License",
    "same terms",
    "following agreement",
)

# Ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "You need a driving license to rent a car under the age of 25.",
    "The bar is licensed to sell alcohol to the general public.",
    "The prisoner was released under the terms of an amnesty.",
    "She studied at MIT and then worked for a software foundation.",
    "The Apache web server, version 2.0, was released in 2002.",
    "A gnu is a large antelope, and the lesser kudu is a smaller one.",
    "The House of Commons debated rights for creative workers.",
    "All seats are reserved, and all tickets are free of charge.",
    "Human rights belong to all, without restriction.",
    "Mozilla published version 3.0 of its browser for BSD and other systems.",
    "Please send a copy of this file by mail, with the publisher in CC.",
    "The domain was opened to the public, and the work is in progress.",
    "Permission was granted, provided that the conditions are met.",
    "The attribution of this work is a matter of international debate.",
)


def build_templates() -> dict[str, list[str]]:
    """Build each family's templates: each of its names in every notice format, plus its licence excerpts."""
    return {
        family: [
            *(
                fmt.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for fmt in NOTICE_FORMATS
            ),
            *LICENSE_EXCERPTS.get(family, ()),
        ]
        for family in LICENSE_NAMES | LICENSE_EXCERPTS
    }


def build_negative_examples() -> list[str]:
    return [
        *(fmt.format(name) for name in OTHER_LICENSE_NAMES for fmt in NOTICE_FORMATS),
        *HARD_NEGATIVES,
    ]
