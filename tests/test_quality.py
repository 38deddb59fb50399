from statline.plans.quality.jobs import input_audit
from tests.made_up import post, team
from tests.support import rows


def test_audit_distinguishes_exact_duplicates_from_key_conflicts(spark, tables):
    duplicate = post("owls", 1, None, 5)
    conflicting_posts = [
        post("owls", 2, None, txt="Owls"),
        post("owls", 2, None, tweeter="Owls"),
    ]
    tables.add("posts", duplicate, duplicate, *conflicting_posts, post(None, 3, None))
    tables.add("teams", team("Owls"), team("Owls"), team("Foxes", league_id=None))
    audit_df = input_audit(spark, tables.path, ["posts", "teams"])
    assert rows(audit_df) == [("posts", 5, 1, 1), ("teams", 3, 1, 1)]
