"""Standard license notices, used as training data and matching templates."""

UNKNOWN = "unknown"

# Short notices, identifiers and opening sentences of public licenses, keyed by license family.
# ``unknown`` holds license statements that belong to none of the listed families.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "MIT License",
        "Licensed under the MIT License.",
        "This project is released under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "BSD License",
        "Distributed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "GPL": (
        "GNU General Public License",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Mozilla Public License",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "Licensed under CC BY 4.0.",
        "https://creativecommons.org/licenses/by/4.0/",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "Licensed under CC BY-SA 4.0.",
        "https://creativecommons.org/licenses/by-sa/4.0/",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
        "Licensed under CC BY-ND 4.0.",
        "https://creativecommons.org/licenses/by-nd/4.0/",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "https://creativecommons.org/licenses/by-nc/4.0/",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "This work has been dedicated to the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    UNKNOWN: (
        "Licensed under the Eclipse Public License, version 2.0.",
        "Licensed under the Artistic License 2.0.",
        "Released under the ISC License.",
        "Distributed under the Boost Software License, Version 1.0.",
        "This work is licensed under the Open Government Licence.",
        "This project is released under the terms of the zlib license.",
        "SPDX-License-Identifier: EUPL-1.2",
        "See the LICENSE file for the terms of use.",
    ),
}
