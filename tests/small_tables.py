"""A folder of small tables whose rows are all made up for the tests."""

from __future__ import annotations

import json
import os
import random
import tempfile

from sessionlens import schemas


def small_tables(spark) -> str:
    rng, out = random.Random(3), tempfile.mkdtemp(prefix="small-tables-")
    days = [f"2026-05-{d:02d}" for d in range(4, 9)]
    actions = []
    for s in range(80):
        for day in rng.sample(days, rng.choice([1, 1, 2, 3])):
            owner = rng.choice([None, s % 20, s % 20, rng.randrange(25)])
            for page in rng.choices(range(1, 5), k=rng.randint(1, 5)):
                row = {"date": day, "user_id": owner, "session_id": f"s{s}", "page_id": page, "action_time": f"{day} 10:00:{rng.randrange(60):02d}"}
                row |= {"search_keyword": rng.choice([None, "", "tea", "tea,cup", "pot"]), "click_category_id": rng.choice([None, 0, 7, 12])}
                actions += [tuple(row.get(c) for c in schemas.ACTION_COLUMNS)] * rng.choice([1, 1, 2])
    users = [(u, f"u{u}", f"n{u}", rng.choice([None, 20, 30, 40]), rng.choice([None, "nurse", "nurse,sales"]), rng.choice(["Elar", "Vevo"]), rng.choice(["male", "female", None])) for u in range(20)]
    users += [users[1], (2, "u2", "other", 50, "clerk", "Elar", "male")]
    optional = {"startAge": ["18"], "endAge": ["35"], "professionals": ["sales,clerk"], "cities": ["Elar"], "sex": ["male"], "keywords": ["cup,pot"], "categoryIds": ["7,012,0"]}
    params = []
    for _ in range(14):
        first, last = sorted(rng.choices(days, k=2))
        params.append({"startDate": [first], "endDate": [last]} | {k: v for k, v in optional.items() if rng.random() < 0.4})
    tasks = [(i, f"t{i}", None, None, None, None, None, json.dumps(p)) for i, p in enumerate(params)]
    versions = [(*u, f"2026-05-0{1 + i % 3} 00:00:00") for i, u in enumerate(users)]
    for name, rows, schema in (("visit_actions", actions, schemas.ACTIONS), ("user_profiles", users, schemas.USERS), ("tasks", tasks, schemas.TASKS), ("profile_versions", versions, schemas.PROFILE_VERSIONS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out
