"""Training examples for the licence classifier."""

# Standard notices, opening clauses and common short forms of public licences, keyed by licence family.
NOTICES = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU Lesser General Public License.",
        "Licensed under the GNU Affero General Public License.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Examples of the unknown class that share vocabulary with the notices: ordinary prose and other licence families.
HARD_NEGATIVES = (
    "You may not drive without a license.",
    "The license fee is published by the foundation.",
    "The Apache web server is used to serve this file.",
    "She studied software at MIT.",
    "The general public may obtain a copy free of charge.",
    "All seats are reserved.",
    "These rights belong to all people.",
    "Version 2.0 of this program was released.",
    "This work is subject to the following conditions.",
    "Mozilla and the GNU project publish source code.",
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Artistic License.",
    "This work is licensed under the Open Government Licence.",
    "This project is licensed under the terms of the zlib license.",
    "SPDX-License-Identifier: EUPL-1.2",
)
