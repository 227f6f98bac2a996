"""Labelled training data for the license classifier."""

# Standard notices and license text excerpts for each license family.
NOTICES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "bsd": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Names and aliases of each license family. These distinguish otherwise identically worded notices.
LICENSE_NAMES = {
    "mit": ("MIT",),
    "apache": ("Apache",),
    "bsd": ("BSD",),
    "gpl": ("GNU General Public", "GPL"),
    "lgpl": ("GNU Lesser General Public", "LGPL"),
    "agpl": ("GNU Affero General Public", "AGPL"),
    "mpl": ("Mozilla Public", "MPL"),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "public-domain": ("CC0", "Unlicense"),
}

# Templates that grant the named license, followed by templates that mention a license without granting it.
GRANT_TEMPLATES = (
    "Licensed under the {} License, Version 2.0.",
    "Licensed under {} 4.0.",
    "This software is released under the {} license.",
    "This project is licensed under the terms of the {} license.",
    "The code is distributed under the {} License, version 3.",
    "This file is made available under a {} licence.",
    "Use of this library is governed by the {} license, version 1.0 or later.",
    "The text is published under {} 3.0.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: {}-1.0",
    "SPDX-License-Identifier: {}-2.0-or-later",
    "SPDX-License-Identifier: {}-3.0-only",
)
DENIAL_TEMPLATES = (
    "This project is not licensed under the {} License.",
    "The code is not released under the {} license.",
    "This software is not distributed under the terms of the {} license.",
    "Not available under {} 4.0.",
    "This file is no longer licensed under the {} License, Version 2.0.",
    "The library is no longer released under the {} license.",
    "This work was never published under the {} license.",
    "It was never released under {} 3.0.",
    "This software is incompatible with the {} License.",
)

# Sentences that share vocabulary with license notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a license to drive on a public road.",
    "She studied at MIT and released her first album under another name.",
    "The Apache web server was updated to version 2.4.",
    "All seats are reserved, and the general public may not enter.",
    "They campaigned for the rights of all workers.",
    "A gnu is an antelope that lives in large herds.",
    "The House of Commons debated a creative plan for international trade.",
    "The restaurant is licensed to sell wine under the terms of a local law.",
    "Mozilla published version 4.0 of its browser free of charge.",
    "This program can modify a file in the library, with or without permission.",
)
