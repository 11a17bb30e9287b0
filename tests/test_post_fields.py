"""Header fields and own text of posts, on made-up posts worked out by hand."""

from datetime import date

from proxlex import jobs
from proxlex.plans.corpus import import_documents
from proxlex.plans.post_fields import posts_with_fields

END = "---END.OF.DOCUMENT---\n"
# Made up for the test.
POSTS = ("From:  ann <a@x.invalid> \nSUBJECT: Re: hi\nfrom: second\nDate: 5 Jan 2005 10:00:00\n\nmine\n> yours\n >mine\nX: y\n" + END
         + END + "no header\nFrom: nobody\n>\n" + END + "Date: Wed, 5 Jan 2005\nSubject:\n" + END
         + "Date: 31 Feb 2005\n\n" + END + "Date: 12 Dec 20055\n" + END + "tail")


def test_fields_and_own_text(spark):
    files = spark.createDataFrame([("a.txt", bytearray(POSTS.encode())), ("b.txt", bytearray(b"four")), ("c.md", bytearray(b"x"))],
                                  "path string, content binary")
    got = [tuple(r)[1:] for r in posts_with_fields(files).orderBy("path", "doc_no").collect()]
    assert got == [
        (0, "ann <a@x.invalid>", "Re: hi", date(2005, 1, 5), " mine  >mine X: y ", 1),
        (1, None, None, None, "", 0),
        (2, None, None, None, "no header From: nobody ", 1),
        (3, None, "", None, "", 0),
        (4, None, None, None, " ", 0),
        (5, None, None, None, "", 0)]


def test_every_imported_document_is_a_post(spark, odd):
    posts = jobs.import_post_fields(spark, odd)
    docs = import_documents(spark.read.parquet(f"{odd}/raw_files.parquet"))
    assert posts.count() == docs.count() == posts.join(docs, ["path", "doc_no"]).count()
    assert posts.where("sender IS NOT NULL AND posted_on IS NOT NULL").count() > 0
