from loadbay.session import compilable_code

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def test_compilable_code_temporarily_sets_method_limit_unless_already_configured(spark):
    session = spark.newSession()
    with compilable_code(session):
        assert session.conf.get(METHOD_LIMIT) == "8000"
    assert session.conf.get(METHOD_LIMIT, None) is None

    session.conf.set(METHOD_LIMIT, 9000)
    with compilable_code(session):
        assert session.conf.get(METHOD_LIMIT) == "9000"
    assert session.conf.get(METHOD_LIMIT) == "9000"
