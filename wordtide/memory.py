"""Utilities for reducing driver memory usage in long-running jobs."""

from __future__ import annotations

from contextlib import suppress

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_INVOKE_ARGUMENTS = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def trim_native_heap(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    After many queries are planned and compiled, the C allocator retains freed memory that still counts against the
    container's limit. This is equivalent to ``jcmd System.trim_native_heap``. It does not trigger garbage collection
    or affect the Java heap, and is a no-op on JVMs without that command.
    """
    jvm = spark._jvm

    def to_java_array(class_name: str, values: list) -> JavaArray:
        array = spark.sparkContext._gateway.new_array(
            getattr(jvm, class_name), len(values)
        )
        array[:] = values
        return array

    with suppress(Py4JError):
        load_class = getattr(jvm, "java.lang.Class").forName
        mbean_server = getattr(
            jvm, "java.lang.management.ManagementFactory"
        ).getPlatformMBeanServer()
        mbean_name = getattr(jvm, "javax.management.ObjectName")(
            "com.sun.management:type=DiagnosticCommand"
        )
        # Py4J resolves methods on the concrete class, which is JDK-internal, so use reflection on the interface.
        param_types = to_java_array(
            "java.lang.Class", list(map(load_class, _INVOKE_ARGUMENTS))
        )
        invoke_method = load_class("javax.management.MBeanServer").getMethod(
            "invoke", param_types
        )
        invoke_method.invoke(
            mbean_server,
            to_java_array(
                "java.lang.Object", [mbean_name, "systemTrimNativeHeap", None, None]
            ),
        )
