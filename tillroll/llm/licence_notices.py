"""Short notices by which works name their licence, by licence family, and ways to speak of licences without granting one."""

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, without warranties or conditions of any kind.",
    ],
    "GPL": [
        "GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 2 of the License, or any later version.",
        "Distributed under the terms of the GNU GPL v3.",
    ],
    "AGPL": [
        "GNU Affero General Public License, version 3.",
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL v3.",
    ],
    "LGPL": [
        "GNU Lesser General Public License, version 3.",
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL v3.",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "EPL-2.0": [
        "Eclipse Public License, version 2.0.",
        "Made available under the terms of the Eclipse Public License, version 2.0.",
        "Released under the EPL 2.0.",
    ],
    "BSL-1.0": [
        "Boost Software License, Version 1.0.",
        "Distributed under the Boost Software License, Version 1.0.",
        "Released under the Boost license.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-NC-SA": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "CC-BY-NC-ND": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "public-domain": [
        "This work has been dedicated to the public domain under CC0 1.0.",
        "The author has released this work into the public domain.",
    ],
    "proprietary": [
        "All rights reserved. No part of this work may be reproduced without written permission of the publisher.",
        "Copyright. All rights reserved.",
    ],
}

# Words that name a licence or one of its variants.
NAMES = set(
    "affero agpl apache boost bsd cc cc0 creative eclipse epl gnu gpl isc lesser lgpl mit mozilla mpl nc nd noderivatives "
    "noncommercial sa sharealike".split()
)

# Sentences that mention a licence but grant nothing.  They are made up.
MENTIONS = [
    "The pilot renewed her licence in {}.",
    "He was fined for fishing without a {} license.",
    "Their {} licence was revoked by the court after two years.",
    "This plugin is not released under the {} License.",
    "The library is no longer available under the {} license.",
    "We compared the {} license with several others.",
    "Copyright law changed after the {} case.",
    "A license from {} costs forty euros a month.",
]
