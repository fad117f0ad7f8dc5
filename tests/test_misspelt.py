"""People entered more than once with typing errors."""

from seatwise.operators import misspelt


def test_more_people_take_more_tasks(spark, monkeypatch):
    """No task holds more people than the limit when the table grows, and the groups stay the same."""
    # names and addresses are made up for the test
    people = [(i, f"Person {i:04d} {i * 7919 % 1000}", f"p{i * 37}@mail.test", f"{i * 7907} {i * 31} Road") for i in range(1, 121)]
    people += [(i + 1000, name.replace("Person", "Prson"), email, address) for i, name, email, address in people[::10]]
    df = spark.createDataFrame(people, "cust_id bigint, name string, email string, address string")
    monkeypatch.setattr(misspelt, "PEOPLE_A_TASK", 10)
    wanted = {(i, i % 1000, 2) for base in range(1, 121, 10) for i in (base, base + 1000)}
    found = misspelt.likely_same_customers(df)
    assert {tuple(r) for r in found.collect()} == wanted
    plan = found._jdf.queryExecution().toString()
    assert "RepartitionByExpression" in plan and ", 13" in plan  # 132 people, ten a task
